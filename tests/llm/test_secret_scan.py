"""All credentials in these tests are synthetic random strings."""

from random import Random
from string import ascii_letters, digits

import pytest

from realmlake.llm.secret_scan import (
    build_corpus_dictionary,
    find_candidates,
    fit_secret_model,
    scan_secrets,
)
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_rows, records

WORDS = "river window garden yellow mountain letter silver forest market simple".split()


def make_files_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, path string, text string")
    )


def random_key(seed):
    return "".join(Random(seed).choices(ascii_letters + digits, k=20 + seed % 12))


def make_synthetic_file(doc_id):
    """Build a file row. Every fourth file has a secret; the rest differ only in value, variable name or path."""
    rng, variant = Random(doc_id), doc_id % 4
    value = (
        "".join(word.title() for word in rng.sample(WORDS, 4))
        if variant == 1
        else random_key(doc_id)
    )
    name = rng.choice(
        ["checksum", "commit"] if variant == 2 else ["password", "apiToken"]
    )
    return (
        doc_id,
        "tests/data.py" if variant == 3 else "src/app.py",
        f'{rng.choice(WORDS)} {name} = "{value}"\n',
    )


@pytest.fixture(scope="module")
def model(spark):
    files_df = make_files_df(
        spark, [make_synthetic_file(doc_id) for doc_id in range(600)]
    )
    findings_df = find_candidates(files_df).selectExpr(
        "*", "if(doc_id < 5, NULL, doc_id % 4 = 0) AS is_secret"
    )
    return fit_secret_model(
        with_conflicting_columns(findings_df),
        build_corpus_dictionary(files_df),
        trees=12,
        depth=6,
    )


def test_filters_false_positives_in_held_out_files(spark, model):
    files_df = make_files_df(
        spark, [make_synthetic_file(doc_id) for doc_id in range(1000, 1400)]
    )
    assert find_candidates(files_df).count() == 400
    flagged_ids = {row["doc_id"] for row in records(scan_secrets(files_df, model))}
    assert len(flagged_ids ^ set(range(1000, 1400, 4))) <= 4


def test_extracts_candidates_with_offsets_and_context(spark):
    text = "😀 x\npwd: hunter22! Incomprehensibilities at https://example.com, key AB12CD34EF56GH78== end.\nnext"
    expected = [
        ("hunter22!", 9, 18, "pwd: "),
        ("AB12CD34EF56GH78==", 69, 87, text[29:69]),
    ]
    assert_rows(
        find_candidates(make_files_df(spark, [(1, "a", text)])),
        expected,
        "value",
        "start",
        "end",
        "before",
    )


def test_handles_edge_case_rows(spark, model):
    secret_line = f'password = "{random_key(4)}"'
    filler = "river " * 100_000 + "Ab" * 20_000 + "\n"
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "src/app.py", filler + secret_line),
        (None, "src/app.py", secret_line),
    ]
    rows += [
        (4, "src/app.py", secret_line),
        (4, "src/app.py", secret_line),
        (5, None, f"commit = {random_key(5)}"),
    ]
    findings_df = scan_secrets(make_files_df(spark, rows), model).where(
        "`end` - start < 100"
    )
    hint = random_key(4)[:4]
    assert_rows(
        findings_df,
        [(3, len(filler) + 12, hint), (None, 12, hint), (4, 12, hint)],
        "doc_id",
        "start",
        "hint",
    )


def test_handles_empty_input(spark, model):
    empty_df = make_files_df(spark, [])
    assert scan_secrets(empty_df, model).isEmpty()
    findings_df = find_candidates(empty_df).selectExpr("*", "true AS is_secret")
    untrained_model = fit_secret_model(findings_df, build_corpus_dictionary(empty_df))
    assert (
        scan_secrets(
            make_files_df(spark, [make_synthetic_file(1)]), untrained_model
        ).count()
        == 1
    )
