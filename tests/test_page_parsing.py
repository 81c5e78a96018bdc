"""Test that parsing avoids rescanning pages and result cards for every field. The pages are synthetic."""

from farelake.operators.frames import create_local_df
from farelake.plans.collect import parse_pages


def test_html_is_cleaned_and_lowercased_once(spark, capsys):
    parse_pages(spark.range(1).selectExpr("string(id) AS html")).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("script|style") == 1
    assert plan.count("lower(html") == 1


def test_parses_nested_and_unclosed_elements(spark):
    html = (
        '<div class="nrc6"><p class="f8F1">f8F1</p><div class="vmXl">08:00 – 10:00</div>'
        '<div class="xdW8"><div class="x vmXl">1 escale</div><div class="f8F1">5 €</div></div>'
        '<div class="f8F1">6 €</div><div class="DOum-name">Tarif flex'
    )
    ((offer,),) = (
        parse_pages(create_local_df(spark, [(html,)], "html string"))
        .select("flights")
        .first()
    )
    assert (offer.departure_time, offer.duration, offer.is_direct) == (
        "08:00 – 10:00",
        "1 escale5 €",
        False,
    )
    assert (offer.price, offer.fare_class) == ("5 €", "Flex")
