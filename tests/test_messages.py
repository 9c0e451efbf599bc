"""Rejected outcomes get the catalogue message and remedy."""

from wardlake.operators import messages


def test_explain_uses_catalogue_and_fallback(spark):
    # made-up outcomes: a catalogued rule, one without an entry, and an applied request
    outcomes = spark.createDataFrame(
        [("add_unit", 1, "rejected", "duplicate_name"), ("add_unit", 2, "rejected", "some_new_rule"),
         ("add_unit", 5, "created", None)], "op string, seq long, status string, rule string")
    got = {r.seq: (r.message, r.hint) for r in messages.explain(outcomes).collect()}
    assert got == {1: messages.EXPLANATIONS["duplicate_name"], 2: ("some_new_rule", None)}
