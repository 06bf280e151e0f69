"""Names a few letters apart, found through the texts that deleting letters leaves.

Two names at most n edits apart have a text in common that deleting at most n
characters from each leaves. So names meet on such texts, not on all pairs of
names, and only those that meet are compared. This also holds for equally long
beginnings of the two names, which bounds the texts of a very long name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkshelf.operators.ranking import spread

#: Characters from which letters are deleted: 301 texts a name for two edits. Longer names are compared whole.
BEGINNING = 24


def _without_letters(text: Column, most: int) -> Column:
    """``text`` and every text left by deleting up to ``most`` of its characters."""
    def shorter(t: Column) -> Column:
        places = F.sequence(F.lit(1), F.length(t))
        return F.transform(places, lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))

    layer = left = F.array(text)
    for _ in range(most):
        layer = F.array_distinct(F.flatten(F.transform(layer, shorter)))
        left = F.concat(left, layer)
    return F.array_distinct(left)


def near_names(names: DataFrame, most: int = 2, name: str = "name") -> DataFrame:
    """Pairs ``name_a < name_b`` of different names at most ``most`` edits apart, with ``edits``.

    An edit inserts, deletes or replaces one character; case does not count. Nulls are left out.
    """
    lowered = names.select(F.col(name).alias("name")).where("name IS NOT NULL").distinct().withColumn("low", F.lower("name"))
    # Names are few megabytes, which Spark would merge into few tasks, but each makes hundreds of texts.
    lowered = spread(lowered, "low")
    texts = F.transform(_without_letters(F.substring("low", 1, BEGINNING), most), lambda t: F.xxhash64(t))
    keyed = lowered.select("name", F.explode(F.array_distinct(texts)).alias("key"))
    a, b = (keyed.select("key", F.col("name").alias(side)) for side in ("name_a", "name_b"))
    # A name stands under hundreds of keys, which Spark's estimate of the size leaves out: without the hint it may
    # broadcast them all.
    met = a.join(b.hint("merge"), "key").where("name_a < name_b")
    near = F.abs(F.length(F.lower("name_a")) - F.length(F.lower("name_b"))) <= most
    # Unlike names are dropped before the shuffle that removes repeated pairs.
    pairs = met.where(near).withColumn("edits", F.levenshtein(F.lower("name_a"), F.lower("name_b"), most)).where("edits >= 0")
    return pairs.select("name_a", "name_b", "edits").distinct()
