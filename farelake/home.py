"""Constants for the home airport, the origin of all collected fares."""

HOME_ORIGIN = "BOD"
HOME_LATITUDE = 44.837789
HOME_LONGITUDE = -0.57918
# Default country for geocoding a city whose country is unknown.
HOME_COUNTRY = "France"
