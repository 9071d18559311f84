import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from realmlake.llm.batches import Words, iter_text_slices, hash_strings, rebatch_by_key


@settings(deadline=None)
@given(st.lists(st.text("ab\0é", max_size=20)))
def test_hashes_match_iff_strings_are_equal(strings):
    hashes = hash_strings(
        pa.array(["ignored", *strings, *strings], pa.string())[1:]
    ).tolist()
    assert hashes[: len(strings)] == hashes[len(strings) :]
    assert len(set(hashes)) == len(set(strings))


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab \t\n\x0b\x0c\r\x1c\x85\xa0", max_size=12)))
def test_words_split_only_on_ascii_whitespace(texts):
    expected = [
        [word.decode() for word in (text or "").encode().split()] for text in texts
    ]
    words = Words.of(pa.array(texts, pa.string()))
    assert words.values.to_pylist() == [
        word for row_words in expected for word in row_words
    ]
    assert words.counts.tolist() == list(map(len, expected))


@settings(deadline=None)
@given(st.lists(st.integers(0, 8)), st.integers(1, 5), st.integers(1, 6))
def test_rebatching_does_not_split_keys_across_batches(keys, batch_size, min_rows):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    groups = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(table.to_batches(batch_size), "key", min_rows)
    ]
    assert [key for group in groups for key in group] == sorted(keys)
    assert all(
        left[-1] != right[0] and len(left) >= min_rows
        for left, right in zip(groups, groups[1:])
    )
    assert all(group.index(group[-1]) < min_rows for group in groups)


def test_slices_cover_all_rows_once():
    texts = pa.array(["a" * 3_000_000, None, "b", "c" * 700_000, "d" * 700_000, ""])
    slices = list(iter_text_slices(texts))
    assert len(slices) > 1
    assert np.concatenate(
        [np.arange(6)[row_slice] for row_slice in slices]
    ).tolist() == list(range(6))
