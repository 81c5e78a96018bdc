"""Models for explaining, predicting and clustering fares."""
