"""Tests for column expressions on hand-picked inputs."""

import csv
import io
import random

import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import col

from cohortkit.functions import casts, delimited, text, vectors
from cohortkit.functions.missing import MissingPolicy, all_finite, is_missing
from cohortkit.runtime import local_table
from tests.support import INF, NAN

VECTOR_TYPE = "array<struct<term_index: bigint, weight: double>>"


@pytest.fixture
def evaluate(spark):
    def run(build_expr, values, data_type="string"):
        df = local_table(spark, [(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(build_expr(col("value"))).collect()]

    return run


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize(
    "policy, missing",
    [
        (MissingPolicy.NULL, [None]),
        (MissingPolicy.SPACE, [None, " "]),
        (MissingPolicy.NAN_SPACE, [None, " ", "NaN", " nAn  "]),
        (MissingPolicy.NAN_EMPTY, [None, "", "NaN", " nAn  "]),
        (MissingPolicy.BLANK, [None, "", " ", "  ", "NaN", " nAn  "]),
    ],
)
def test_missing_policies_on_string_and_numeric_columns(spark, policy, missing):
    texts = [None, "", " ", "  ", "NaN", " nAn  ", "\t", "\tnan", "N/A", "banana", "0"]
    df = local_table(
        spark, [(value, NAN) for value in texts], "`a.b c` string, number double"
    )
    assert [
        row[0] for row in df.filter(is_missing(df.schema[0], policy)).collect()
    ] == missing
    assert df.select(is_missing(df.schema[1], policy)).first()[0] == ("NaN" in missing)


def test_all_finite_rejects_null_nan_and_infinity(evaluate):
    is_finite = evaluate(
        lambda _: all_finite(["value"]), [0.0, -1e300, None, NAN, INF, -INF], "double"
    )
    assert is_finite == [True, True, False, False, False, False]


@pytest.mark.usefixtures("either_ansi_mode")
def test_lenient_integer_truncates_decimals_and_nulls_invalid_input(evaluate):
    valid = {
        "3.0": 3,
        " 2008.0 ": 2008,
        "7.9": 7,
        "-1.5": -1,
        "+4": 4,
        "2147483647.9": 2147483647,
    }
    invalid = [
        None,
        "",
        " ",
        "\t3",
        "3\n",
        "10+",
        "1e2",
        "1,200",
        "NaN",
        "2147483648",
        "٣",
    ]
    assert evaluate(casts.lenient_integer, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]
    assert evaluate(
        lambda value: casts.lenient_integer(value, "bigint"), ["9007199254740993.0"]
    ) == [2**53 + 1]


@pytest.mark.usefixtures("either_ansi_mode")
def test_double_casts_reject_formats_accepted_by_builtin_cast(evaluate):
    inputs = ["1e2", ".5", " 2 ", "-INF", "1d", "0x1p3", "Infinity"]
    assert evaluate(casts.strict_double, inputs) == [
        100,
        0.5,
        None,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(casts.lenient_double, [*inputs, "NaN"]) == [
        100,
        0.5,
        2,
        -INF,
        None,
        None,
        None,
        None,
    ]


def split(spark, lines, separator):
    df = local_table(spark, [(line,) for line in lines], "line string")
    fields_df = df.select(
        delimited.try_split_fields(col("line"), separator).alias("fields")
    )
    return [
        row[0]
        for row in fields_df.selectExpr(
            f"transform(fields, f -> {delimited.unescape_field_sql('f')})"
        ).collect()
    ]


@pytest.mark.parametrize("separator", [",", ";", "|", "\t"])
def test_split_round_trips_csv_writer_output(spark, separator):
    rng = random.Random(0)
    records = [
        [
            "".join(rng.choices('ab ,;|\t""\\\n\ré', k=rng.randint(0, 4)))
            for _ in range(rng.randint(1, 4))
        ]
        for _ in range(500)
    ]

    def serialize_record(record):
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, delimiter=separator, quoting=quoting).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    expected = [[field or None for field in record] for record in records]
    assert split(spark, list(map(serialize_record, records)), separator) == expected


def test_split_returns_null_for_malformed_quoting(spark):
    # These lines are intentionally malformed.
    assert (
        split(
            spark, ['a,"b', 'a"b,c', '"a"b,c', '"a" ,b', ' "a",b', '"""', 'a,b""'], ","
        )
        == [None] * 7
    )


def test_large_quoted_field_does_not_overflow_stack(spark):
    assert split(spark, ['x,"' + 'a"",' * 200_000 + '"'], ",") == [
        ["x", 'a",' * 200_000]
    ]


def test_normalize_strips_characters_while_words_splits_on_boundaries(evaluate):
    texts = ["AI-based R&D, café 3D", None, "no\xa0break \x0b space"]
    assert evaluate(text.normalize, texts) == [
        "aibased rd caf d",
        "",
        "nobreak \x0b space",
    ]
    assert evaluate(text.words, texts) == [
        ["ai", "based", "café", "3d"],
        [],
        ["no", "break", "space"],
    ]
    terms = evaluate(lambda value: text.tokenize_letters(value, ["rd"]), texts)
    assert terms == [["aibased", "caf"], [], ["nobreak", "space"]]


def test_split_on_whitespace_matches_mllib_tokenizer(spark):
    texts = ["", " ", "\t\n", " A  b\tC \n", "a b", "x", "\x0bx\f\r"]
    tokenizer = Tokenizer(inputCol="text", outputCol="expected")
    df = tokenizer.transform(local_table(spark, list(zip(texts)), "text string"))
    for expected, tokens in df.select(
        "expected", text.split_on_whitespace(col("text"))
    ).collect():
        assert tokens == expected


def test_counts_terms_per_row(evaluate):
    counts = evaluate(
        text.term_counts, [["b", "a", "b", "c", "b"], ["a"], []], "array<string>"
    )
    assert counts == [[("a", 1), ("b", 3), ("c", 1)], [("a", 1)], []]


def test_sparse_vector_arithmetic(evaluate):
    inputs = [[{"term_index": 1, "weight": 3.0}, {"term_index": 4, "weight": 4.0}], []]
    assert evaluate(vectors.unit_length, inputs, VECTOR_TYPE) == [
        [(1, 0.6), (4, 0.8)],
        [],
    ]
    ml_vectors = evaluate(
        lambda vector: vectors.to_ml_vector(vector, 5), inputs, VECTOR_TYPE
    )
    assert ml_vectors == [SparseVector(5, {1: 3.0, 4: 4.0}), SparseVector(5, {})]
