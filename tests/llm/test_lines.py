"""Tests bit-parallel edit distance against Spark's levenshtein, and line deduplication against brute force."""

import random
import re

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from glomera.llm import corpus, edit_join, lines
from glomera.llm.edit_distance import bounded_edit_distance
from glomera.llm.lines import LineDeduplicator
from glomera.sources.workspace import materialize
from tests.llm.support import documents, random_text
from tests.support import assert_same_rows


def apply_random_edits(rng, text, n_edits, alphabet="abé😀"):
    for _ in range(n_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def test_bounded_edit_distance_matches_levenshtein_up_to_limit(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab😀", k=rng.choice([0, 1, 2, 5, 9, 20, 150])))
        for _ in range(3_000)
    ]
    edited_texts = [apply_random_edits(rng, text, rng.randrange(9)) for text in texts]
    pairs = spark.createDataFrame(
        pa.table({"first": texts, "second": edited_texts})
    ).repartition(4)
    for limit in (0, 1, 2, 5, 30):
        expected = F.least(F.levenshtein("first", "second"), F.lit(limit + 1))
        assert (
            pairs.where(
                bounded_edit_distance(F.col("first"), F.col("second"), limit)
                != expected
            ).take(3)
            == []
        )


def expected_cleaning(rows, max_edits, min_chars):
    line_rows = [
        {"doc": doc_id, "line": line}
        for doc_id, text in sorted(rows)
        for line in text.split("\n")
    ]
    with duckdb.connect() as connection:
        connection.register(
            "lines",
            pa.Table.from_pylist([row | {"no": i} for i, row in enumerate(line_rows)]),
        )
        min_distances = dict(
            connection.sql(
                f"""SELECT a.no, min(levenshtein(strip_accents(a.line), strip_accents(b.line)))
                FROM lines a JOIN lines b ON b.no < a.no AND abs(len(a.line) - len(b.line)) <= {max_edits}
                WHERE least(len(a.line), len(b.line)) >= {min_chars}
                    OR a.line = b.line AND regexp_matches(a.line, '[\\pL\\pN]')
                GROUP BY a.no"""
            ).fetchall()
        )
    for doc_id, _ in rows:
        doc_lines = [
            (row["line"], min_distances.get(i, 99))
            for i, row in enumerate(line_rows)
            if row["doc"] == doc_id
        ]
        text = "\n".join(line for line, distance in doc_lines if distance > max_edits)
        yield doc_id, text, len(doc_lines), sum(not d for _, d in doc_lines), sum(
            0 < d <= max_edits for _, d in doc_lines
        )


@pytest.mark.parametrize(
    ("max_edits", "min_chars", "crowded_lines"), [(2, 20, 16), (3, 1, 2), (1, 8, 10**6)]
)
def test_deduplication_matches_brute_force(spark, max_edits, min_chars, crowded_lines):
    rng = random.Random(max_edits)
    lengths = [3, 9, 20, 23, 31, 32, 47, 64, 65, 127]
    originals = ["".join(rng.choices("abcdé ", k=length)) for length in lengths]
    all_lines = [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(6), "abé")
        for _ in range(700)
    ]
    all_lines += [
        f"Page {rng.randrange(10**5)} of the collected minutas" for _ in range(100)
    ]
    rng.shuffle(all_lines)
    rows = [(doc_id, "\n".join(all_lines[doc_id::100])) for doc_id in range(100)]
    cleaned = LineDeduplicator(max_edits, min_chars, crowded_lines, lane_lines=8).clean(
        documents(spark, rows)
    )
    assert_same_rows(cleaned, expected_cleaning(rows, max_edits, min_chars))


def test_finds_near_duplicates_among_templated_lines(spark):
    rng = random.Random(4)
    originals = [
        f"Receipt {rng.randrange(10**12):012} was filed with the other papers"
        for _ in range(400)
    ]
    rows = list(
        enumerate(
            originals
            + [
                apply_random_edits(rng, line, rng.randrange(4), "059x")
                for line in originals
            ]
        )
    )
    cleaned = LineDeduplicator(lane_lines=64).clean(documents(spark, rows))
    assert_same_rows(cleaned, expected_cleaning(rows, max_edits=2, min_chars=20))


def test_removes_short_footer_only_on_exact_match(spark):
    footer = "Back to the top."
    rows = [(doc_id, f"part {doc_id}\n\n}}\n{footer}") for doc_id in range(30)]
    rows += [(30, "目次\n7\n目次\n7"), (31, "Back to the top!"), (32, footer)]
    expected = [
        (0, rows[0][1], 4, 0, 0),
        *((doc_id, f"part {doc_id}\n\n}}", 4, 1, 0) for doc_id in range(1, 30)),
    ]
    expected += [(30, "目次\n7", 4, 2, 0), (31, "Back to the top!", 1, 0, 0)]
    docs = documents(spark, rows)
    assert_same_rows(LineDeduplicator().clean(docs), [*expected, (32, "", 1, 1, 0)])
    assert_same_rows(
        LineDeduplicator().rewrite(docs).select("doc_id", "text"),
        [row[:2] for row in expected],
    )


def test_handles_edge_case_rows_without_python_udfs_or_cross_joins(spark, monkeypatch):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    for module in (corpus, edit_join, lines):
        monkeypatch.setattr(module, "materialize", record_plan_and_materialize)
    line = "a line that is long enough to count"
    long_line = random_text(random.Random(0), 30_000)
    near_duplicate = f"X{long_line[1:-1]}Y"
    rows = [
        (None, line),
        (1, None),
        (2, ""),
        *[(3, f"}}\n{line}!\n\n}}")] * 2,
        (4, long_line),
        (5, f"{near_duplicate}\n{line}\n"),
    ]
    docs = materialize(
        documents(spark, rows).withColumn("n_chars", F.lit(-1).cast("long"))
    )
    expected = [
        (None, line, 1, 0, 0),
        (1, "", 1, 0, 0),
        (2, "", 1, 0, 0),
        (4, long_line, 1, 0, 0),
        (5, "", 3, 1, 1),
    ]
    assert_same_rows(
        record_plan_and_materialize(LineDeduplicator().clean(docs)),
        expected + [(3, "}\n\n}", 4, 0, 1)] * 2,
    )
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))

    rewritten = LineDeduplicator().rewrite(docs)
    assert rewritten.dtypes == docs.dtypes
    unchanged_rows = [(None, line, -1), (1, None, -1), (2, "", -1), (4, long_line, -1)]
    assert_same_rows(
        rewritten.select("doc_id", "text", "n_chars"),
        unchanged_rows + [(3, "}\n\n}", 4)] * 2,
    )


def test_handles_empty_input(spark):
    assert LineDeduplicator().clean(documents(spark, [])).isEmpty()
