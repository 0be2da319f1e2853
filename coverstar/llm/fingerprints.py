"""Homomorphic fingerprints of texts as multisets of paragraphs, using only Spark SQL functions.

A paragraph is a non-empty line. SHA-512 maps it to a vector of 264 lanes, and a text's fingerprint
is the element-wise sum of its paragraph vectors, modulo powers of two (Bellare and Micciancio, "A
new paradigm for collision-free hashing", 1997). Fingerprints are therefore order-independent, and
paragraphs, documents or whole shards can be added or removed without reading the remaining data.

- 8 check lanes each take 32 bits of the digest, modulo 2^32. They distinguish multisets.
- 256 sign lanes each map one bit to +1 or -1, modulo 2^16. They are a random projection of the
  paragraph counts, so the angle between two fingerprints estimates how much their texts overlap.

Accidental collisions are negligible, but there are too few lanes to resist a collision attack.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverstar.operators.joins import join_dimension, with_size_stats

CHECK_LANES, CHECK_BITS = 8, 32
SIGN_LANES, SIGN_BITS = 256, 16

_WORD_BITS = 32
_DIGEST_WORDS = CHECK_LANES + SIGN_LANES // _WORD_BITS


def fingerprint_documents(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add the fingerprint of each row's full text as an array of signed lanes, without a shuffle.

    Null or empty text has no paragraphs, so all its lanes are 0. Duplicate rows get identical results.
    """
    return docs.withColumn(output_col, fingerprint(F.col(text_col)))


def sum_fingerprints(
    docs: DataFrame, group_cols: Sequence[str], copies: Column | None = None
) -> DataFrame:
    """Sum the `fingerprint` column grouped by `group_cols`, treating null as a regular key value.

    Two shards or releases contain the same paragraphs if and only if their sums are equal. Each row is
    counted `copies` times (once by default). Partial aggregation means skewed groups add no extra cost.
    """
    weight = (F.lit(1) if copies is None else F.coalesce(copies, F.lit(0))).cast(
        "decimal(19,0)"
    )
    exploded_lanes = F.posexplode(_coalesce_fingerprint(F.col("fingerprint")))
    lane_rows = docs.select(
        F.struct(*group_cols).alias("key"), weight.alias("copies"), exploded_lanes
    )
    total = F.pmod(
        F.sum(F.col("col").cast("decimal(10,0)") * F.col("copies")),
        F.lit(1 << CHECK_BITS),
    )
    lane_totals = lane_rows.groupBy("key", "pos").agg(
        total.cast("bigint").alias("total")
    )
    vectors = lane_totals.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("pos", "total"))).alias("lanes")
    )
    return vectors.select(
        "key.*", _wrap_lanes(F.col("lanes.total")).alias("fingerprint")
    )


def apply_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply `edits` (doc_id, text, copies) to the `fingerprint` column without needing the document text.

    Each edit inserts its paragraphs `copies` times, or deletes them if `copies` is negative. Edits with
    a null or unknown doc_id, or with null copies, are ignored. Duplicate edits are each applied.
    """
    deltas = sum_fingerprints(
        fingerprint_documents(edits), ["doc_id"], F.col("copies")
    ).toDF("doc_id", "change")
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    joined = join_dimension(
        rows, with_size_stats(deltas), ["doc_id"], salt_by=["row.fingerprint"]
    )
    updated = F.col("row").withField(
        "fingerprint", add(F.col("row.fingerprint"), F.col("change"))
    )
    return joined.select(updated.alias("row")).select("row.*")


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of a text by summing its paragraph vectors."""

    def sum_lanes(digests: Column) -> Column:
        def sum_word_lanes(word_index: Column) -> Column:
            words = F.transform(
                digests, lambda digest: _parse_hex_field(digest, word_index * 8, 8)
            )
            return F.when(
                word_index < CHECK_LANES, F.array(_array_sum(words))
            ).otherwise(_let(words, sum_sign_lanes))

        return F.flatten(F.transform(_index_sequence(_DIGEST_WORDS), sum_word_lanes))

    def sum_sign_lanes(words: Column) -> Column:
        return F.transform(
            _index_sequence(_WORD_BITS),
            lambda bit: 2 * _array_sum(words, lambda word: F.getbit(word, bit))
            - F.size(words),
        )

    paragraphs = F.array_remove(
        F.split(F.replace(F.coalesce(text, F.lit("")), F.lit("\r"), F.lit("\n")), "\n"),
        "",
    )
    return _wrap_lanes(
        _let(
            F.transform(paragraphs, lambda paragraph: F.sha2(paragraph, 512)), sum_lanes
        )
    )


def add(left: Column, right: Column) -> Column:
    """Return the fingerprint of the combined paragraphs of both inputs, treating null as empty text."""
    return _wrap_lanes(
        F.zip_with(
            _coalesce_fingerprint(left),
            _coalesce_fingerprint(right),
            lambda a, b: a + b,
        )
    )


def subtract_fingerprints(left: Column, right: Column) -> Column:
    """Return the fingerprint of `left` with the paragraphs of `right` removed, treating null as empty text."""
    return _wrap_lanes(
        F.zip_with(
            _coalesce_fingerprint(left),
            _coalesce_fingerprint(right),
            lambda a, b: a - b,
        )
    )


def estimate_cosine_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity of two texts' paragraph counts, in [0, 1] with standard error at most 1/16.

    Equal fingerprints return 1, and null is treated as empty text. The estimate is valid as long as
    each paragraph occurs fewer than about 30,000 times.
    """

    def compute_cosine(pair: Column) -> Column:
        a, b = (F.slice(pair[side], CHECK_LANES + 1, SIGN_LANES) for side in (0, 1))
        norm_product = F.sqrt(_array_sum(a, lambda x: x * x)) * F.sqrt(
            _array_sum(b, lambda x: x * x)
        )
        estimate = F.try_divide(
            _array_sum(F.zip_with(a, b, lambda x, y: x * y)), norm_product
        )
        return F.when(pair[0] == pair[1], 1.0).otherwise(
            F.least(F.greatest(estimate, F.lit(0.0)), F.lit(1.0))
        )

    return _let(
        F.array(_coalesce_fingerprint(left), _coalesce_fingerprint(right)),
        compute_cosine,
    )


def to_hex(lanes: Column) -> Column:
    """Encode a fingerprint as 1,088 lowercase hexadecimal digits."""

    def format_lane(lane: Column, bits: int) -> Column:
        return F.lpad(F.hex(lane.bitwiseAND((1 << bits) - 1)), bits // 4, "0")

    return F.lower(F.array_join(_transform_by_lane_width(lanes, format_lane), ""))


def from_hex(hex_string: Column) -> Column:
    """Decode a fingerprint encoded by `to_hex`."""
    check_width = CHECK_BITS // 4
    sign_width = SIGN_BITS // 4

    def parse_lanes(text: Column) -> Column:
        return F.concat(
            F.transform(
                _index_sequence(CHECK_LANES),
                lambda i: _parse_hex_field(text, i * check_width, check_width),
            ),
            F.transform(
                _index_sequence(SIGN_LANES),
                lambda i: _parse_hex_field(
                    text, CHECK_LANES * check_width + i * sign_width, sign_width
                ),
            ),
        )

    return F.when(hex_string.isNotNull(), _wrap_lanes(_let(hex_string, parse_lanes)))


def _wrap_lanes(lanes: Column) -> Column:
    """Wrap each lane to the signed integer range of its bit width."""
    return _transform_by_lane_width(
        lanes, lambda lane, bits: F.shiftright(F.shiftleft(lane, 64 - bits), 64 - bits)
    )


def _transform_by_lane_width(
    lanes: Column, func: Callable[[Column, int], Column]
) -> Column:
    def transform_lane(lane: Column, index: Column) -> Column:
        return F.when(index < CHECK_LANES, func(lane, CHECK_BITS)).otherwise(
            func(lane, SIGN_BITS)
        )

    return F.transform(lanes, transform_lane)


def _coalesce_fingerprint(lanes: Column) -> Column:
    return F.coalesce(
        lanes, F.array_repeat(F.lit(0).cast("bigint"), CHECK_LANES + SIGN_LANES)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, regardless of how often `body` references it in nested expressions."""
    return F.transform(F.array(value), body)[0]


def _array_sum(
    values: Column, func: Callable[[Column], Column] = lambda x: x
) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + func(x))


def _index_sequence(count: int) -> Column:
    return F.sequence(F.lit(0), F.lit(count - 1))


def _parse_hex_field(hex_string: Column, start: Column, width: int) -> Column:
    return F.conv(F.substring(hex_string, start + 1, width), 16, 10).cast("bigint")
