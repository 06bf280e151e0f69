"""Fingerprints of texts whose likeness falls with the edit distance, by Order MinHash.

Plain MinHash compares sets and so cannot tell a text from its words in another
order. Order MinHash (Marçais et al., 2019) keeps the order:

1. A text is a sequence of words; every Chinese, Japanese or Thai character is
   a word. Two neighbouring words are a k-mer, and repeated k-mers are told
   apart by the number of their occurrence.
2. Each of ``ORDERS`` random orders selects the ``PICKED`` smallest k-mers. The
   orders are rotations of one hash order, so every k-mer is hashed once and an
   order's smallest k-mers are the ones that follow its starting point.
3. The selected k-mers go back into text order and are hashed together. Two
   texts are alike in as many orders as these hashes are equal.

Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
#: Thai, Lao, Japanese and Chinese characters.
UNSPACED = "[฀-໿぀-ヿ㐀-鿿]"
PICKED = 2
ORDER_BITS = 6
ORDERS = 1 << ORDER_BITS
DIGITS = 4  # hexadecimal digits kept of each hash
#: Sorted values hold a hash in the upper bits and a place in the text in the lower ones.
PLACE = (1 << 31) - 1


def _marked(value: Column, place: Column) -> Column:
    return value.bitwiseAND(F.lit(~PLACE)).bitwiseOR(place.cast("long"))


def count_smaller(values: Column, limit: Column) -> Column:
    """How many of the sorted ``values`` are smaller than ``limit``, by binary search."""
    bits = F.sequence(F.floor(F.log2(F.size(values))).cast("int"), F.lit(0), F.lit(-1))

    def step(low: Column, bit: Column) -> Column:
        far = low + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(values, far - 1) < limit, far).otherwise(low)

    return F.aggregate(bits, F.lit(0), step)


def with_fingerprint(docs: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """Adds ``name``, a string of ``ORDERS`` groups of ``DIGITS`` hexadecimal digits.

    Null texts and texts without a word get an empty fingerprint. Texts that
    differ in white space only get equal ones. A very long text takes some 100
    bytes of memory a word. A column that is already called ``name`` is replaced.
    """
    others = [c for c in docs.columns if c != name]
    words, found, ranked, firsts = (f"_{name}_{part}" for part in ("words", "found", "ranked", "firsts"))

    # Looking behind every character takes long, so only texts that need it are split that way.
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = F.when(text.rlike(UNSPACED), F.split(text, f"{SPACE}|(?<={UNSPACED})")).otherwise(F.split(text, SPACE))
    df = docs.withColumn(words, F.array_remove(split, ""))

    def kmer_at(word: Column, i: Column) -> Column:
        return F.xxhash64(word, F.get(words, i + 1))

    df = df.withColumn(found, F.sort_array(F.transform(words, lambda word, i: _marked(kmer_at(word, i), i))))

    # Equal k-mers stand side by side, in text order: all but the first get a new hash from their number.
    def numbered(x: Column, i: Column) -> Column:
        kmer = x.bitwiseAND(F.lit(~PLACE))
        again = _marked(F.xxhash64(kmer, i - count_smaller(F.col(found), kmer)), x.bitwiseAND(F.lit(PLACE)))
        return F.when(F.get(F.col(found), i - 1) >= kmer, again).otherwise(x)

    df = df.withColumn(ranked, F.sort_array(F.transform(found, numbered)))

    # The hash range has as many parts as there are orders; an order starts where its part does.
    parts = F.transform(ranked, lambda x: F.shiftright(x, 64 - ORDER_BITS))
    df = df.withColumn(f"{firsts}_parts", parts)
    df = df.withColumn(firsts, F.array(*[F.array_position(f"{firsts}_parts", F.lit(j - ORDERS // 2).cast("long")) for j in range(ORDERS)]))

    def order(first: Column, j: Column) -> Column:
        start = F.call_function("shiftleft", j.cast("long") - ORDERS // 2, F.lit(64 - ORDER_BITS))
        at = F.when(first > 0, first.cast("int") - 1).otherwise(count_smaller(F.col(ranked), start))
        return F.transform(F.array(at), picked)[0]

    def picked(at: Column) -> Column:
        places = [F.get(ranked, F.pmod(at + k, F.size(ranked))).bitwiseAND(F.lit(PLACE)).cast("int") for k in range(PICKED)]
        in_text_order = F.transform(F.array_sort(F.array(*places)), lambda i: kmer_at(F.get(words, i), i))
        return F.substring(F.lpad(F.hex(F.xxhash64(in_text_order)), 16, "0"), 1, DIGITS)

    value = F.when(F.size(words) > 0, F.array_join(F.transform(firsts, order), "")).otherwise("")
    return df.withColumn(name, value).select(*others, name)


def likeness(a: Column, b: Column) -> Column:
    """The share of orders in which two fingerprints agree; two empty ones are alike."""
    at = F.sequence(F.lit(0), F.lit(ORDERS - 1))
    same = F.filter(at, lambda i: F.substr(a, i * DIGITS + 1, F.lit(DIGITS)) == F.substr(b, i * DIGITS + 1, F.lit(DIGITS)))
    return F.when(a == b, F.lit(1.0)).when((a == "") | (b == ""), F.lit(0.0)).otherwise(F.size(same) / F.lit(float(ORDERS)))
