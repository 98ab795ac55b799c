"""What languages are learned from, and texts without letters."""

from itertools import islice, product

from pyspark.sql import functions as F

from fleetscope.llm import language
from tests.llm.data import documents


def test_only_letters_of_the_higher_planes_count(spark):
    known = language.learn(documents(spark, seed=2))
    texts = spark.createDataFrame([("\U0001F44D 100 %",), ("\U0001F600\U0001F680",), ("\U00020000\U00020001 1",)], "text string")
    got = [tuple(r) for r in texts.coalesce(1).select(language.language_column(known, F.col("text")).alias("l")).select("l.lang", "l.score").collect()]
    assert got[:2] == [("und", 0.0)] * 2 and got[2][0] != "und"


def test_every_document_is_learned_from(spark):
    words = ["".join(w) for w in islice(product("abcdefghijklmnopqrstuvwxyz", repeat=3), 9000)]
    known = language.learn(spark.createDataFrame([(w, "x") for w in words], "text string, lang string"))
    seen = known.table[language._trigrams(words)[0]]
    assert seen.min() > known.table.min()
