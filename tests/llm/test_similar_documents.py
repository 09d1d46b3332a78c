"""How the texts of similar documents are found."""

from pyspark.sql import functions as F

from verdure.llm.jaccard import _marked


def test_chosen_texts_are_found_without_moving_texts(spark):
    docs = spark.range(5000).select(F.when(F.col("id") > 9, F.col("id")).alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    chosen = docs.where("text_hash % 3 = 0")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the chosen ones were many
    try:
        found = _marked(docs, chosen)
        texts = {row["text"] for row in found.collect()}
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    wanted = {row["text"] for row in chosen.collect()}
    assert wanted <= texts and len(texts) <= len(wanted) + 5
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
