from realmlake.jobs import translations
from realmlake.operators import captions
from realmlake.sources.results import read_result
from tests.models.translations import compute_fingerprint
from tests.support import assert_rows, collect_column

SOURCE_CAPTION = {"shipped": True, "caption": "Axe||de=Axt||fr=Hache||@src=axe"}


def test_cultures_fall_back_to_parent_sibling_and_neutral(frame):
    captions_df = frame(
        "captions",
        [{"caption": "Text||en=Other||DE=Etwas||zh-CN=文||pt-BR=||pt=Texto"}],
    )
    localized_df = captions.localize(
        captions_df, "caption", ["en-US", "de-AT", "zh", "pt-BR", "fr"]
    )
    expected = [
        ("Text", "neutral"),
        ("Etwas", "parent"),
        ("文", "sibling"),
        (None, "exact"),
        ("Text", "neutral"),
    ]
    assert_rows(localized_df, expected, "localized", "resolved_by")


def test_source_linking_is_idempotent(spark, folder, tmp_path):
    tables = folder(
        captions=[
            SOURCE_CAPTION,
            {"caption": "Axe||@SRC=||de=Beil"},
            {"caption": "axe"},
            {"owner_key": "other"},
        ]
    )
    translations.caption_source_linking(spark, tables, str(tmp_path))
    merged_df = read_result(spark, f"{tmp_path}/captions")
    assert collect_column(merged_df, "caption", "caption_id") == [
        SOURCE_CAPTION["caption"],
        "Axe||de=Beil||@src=axe",
        "axe",
        None,
    ]
    assert_rows(read_result(spark, f"{tmp_path}/link_counts"), [(1, 1, 1)])
    assert_rows(
        captions.link_sources(merged_df),
        [(3, "skipped"), (4, "unmatched")],
        "caption_id",
        "status",
    )


def test_fingerprint_distinguishes_stale_from_customized_translations(
    spark, folder, tmp_path
):
    stale_prefix = "Axe||de=Beil||es=Hacha||@src=axe||@stamp="
    stored_captions = [
        stale_prefix + compute_fingerprint("Axe", {"de": "Beil", "es": "Hacha"}),
        stale_prefix + "0",
        "Bow||@src=bow",
    ]
    changes_df = translations.caption_change_review(
        spark,
        folder(captions=[SOURCE_CAPTION, *({"caption": c} for c in stored_captions)]),
        str(tmp_path),
    )
    expected = [
        (2, "de", "updated"),
        (2, "fr", "missing"),
        (2, "es", "removed"),
        (3, "de", "customized"),
        (3, "fr", "missing"),
    ]
    assert_rows(changes_df, expected, "caption_id", "language_code", "change")
    assert_rows(read_result(spark, f"{tmp_path}/unresolved_sources"), [(1, "bow", 1)])


def test_applies_only_selected_changes_and_preserves_customized_translations(
    spark, folder, tmp_path
):
    stored_captions = [
        "Axe||de=Axt||@src=axe",
        "Axe||de=Beil||@src=axe",
        "Axe||junk||DE=||@src=axe",
    ]
    selected_df = spark.createDataFrame(
        [(2, "fr"), (3, "de"), (3, "fr")], "caption_id bigint, language_code string"
    )
    translations.caption_change_apply(
        spark,
        folder(captions=[SOURCE_CAPTION, *({"caption": c} for c in stored_captions)]),
        str(tmp_path),
        selected_df,
    )
    synced_caption = f"{SOURCE_CAPTION['caption']}||@stamp={compute_fingerprint('Axe', {'de': 'Axt', 'fr': 'Hache'})}"
    merged_captions = collect_column(
        read_result(spark, f"{tmp_path}/captions"), "caption", "caption_id"
    )
    assert merged_captions == [
        SOURCE_CAPTION["caption"],
        synced_caption,
        "Axe||de=Beil||fr=Hache||@src=axe",
        stored_captions[2],
    ]


def test_caption_with_trailing_pipe_is_linked_once_and_preserves_text(spark, frame):
    captions_df = frame(
        "captions",
        [
            {"caption": "Axe||de=Beil|"},
            {"shipped": True, "caption": "Axe||fr=Hache||@src=axe"},
        ],
    )
    linked_df = captions.with_source_keys(
        captions_df, captions.link_sources(captions_df)
    )
    assert (
        collect_column(linked_df, "caption", "caption_id")[0]
        == "Axe||@src=axe||de=Beil|"
    )
    linked_df = spark.createDataFrame(linked_df.toArrow())
    assert captions.link_sources(linked_df).isEmpty()
    updated_df = captions.apply_changes(captions.compare_with_sources(linked_df))
    assert_rows(updated_df, [("Axe||fr=Hache||@src=axe||de=Beil|",)], "caption")
