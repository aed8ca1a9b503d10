from pushback.jobs import challenger
from pushback.operators.cleaning import clean
from tests.rows import flights, random_flights, values


def test_duplicates_are_all_scored_but_counted_once_in_model_comparison(spark, lake):
    scored_ids = values(
        challenger.run(lake, clean(flights(spark, *random_flights(300) * 2))),
        "flight_id",
    )
    assert len(scored_ids) >= 2 * len(set(scored_ids)) > 0
    assert (
        values(lake.read(challenger.MODEL_COMPARISON), "flights")
        == [len(set(scored_ids))] * 2
    )
