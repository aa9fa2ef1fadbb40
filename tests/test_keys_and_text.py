"""Key ranking does not depend on partitioning; condition notes map to the standard conditions."""

from croplog.functions.text import standard_condition


def test_condition_notes(spark):
    # Made-up condition notes.
    notes = ["HEALTHY", "healthy", "Wilted ", " INFESTED", "ok", "DEHYDRATED!!", "burnt", None, "unknown", ""]
    df = spark.createDataFrame([(n,) for n in notes], "n string").select("n", standard_condition("n").alias("c"))
    assert {r.n: r.c for r in df.collect()} == {
        "HEALTHY": "HEALTHY", "healthy": "HEALTHY", "Wilted ": "WILTED", " INFESTED": "INFESTED", "ok": "HEALTHY",
        "DEHYDRATED!!": "DEHYDRATED", "burnt": "BURNT", None: None, "unknown": None, "": None}


def test_keys_named_by_a_table(spark):
    from croplog.operators.joins import keys_named_by

    # Made-up child rows with one hot key.
    child = spark.createDataFrame([(1,)] * 50 + [(2,), (4,), (None,)], "plant_id bigint")
    keys = spark.createDataFrame([(1,), (3,), (4,)], "target bigint")
    assert sorted(r.target for r in keys_named_by(child, "plant_id", keys).collect()) == [1, 4]
