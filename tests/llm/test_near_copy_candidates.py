from tallyroll.llm.minhash_dedup import candidates


def test_bands_of_a_large_group_share_their_centres(spark):
    members = spark.range(200).selectExpr("id AS doc", "explode(sequence(1L, 20L)) AS band", "if(id < 100, 0L, id) AS root")
    assert candidates(members, 1).count() <= 500
