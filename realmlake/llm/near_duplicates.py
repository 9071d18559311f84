"""Find near-duplicate documents with a Jaccard similarity join on word shingles and Bayesian candidate pruning.

Candidate pairs are those whose MinHash signatures match in an LSH band. Signatures are compared incrementally, and a
pair is pruned once it is too unlikely to reach the threshold. The remaining pairs are verified on their shingle sets
(BayesLSH-Lite in Satuluri and Parthasarathy, "Bayesian locality sensitive hashing", VLDB 2012).

Candidate pairs are never materialized as rows, and identical texts are deduplicated first. Texts with a candidate are
partitioned into *blocks* of bounded size that co-locate similar texts, and two blocks that share an LSH bucket form a
*tile*. A task prunes and verifies a tile as a matrix, and each pair belongs to exactly one tile. This distributes a
large group of near duplicates across many equally sized tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from realmlake.functions.columns import derive, aggregate_by
from realmlake.llm.batches import (
    counts_to_offsets,
    compute_minhashes,
    find_run_starts,
    mix64,
    hash_shingles,
    iter_text_slices,
    rebatch_by_key,
)
from realmlake.llm.corpus import (
    KEY_COLUMNS,
    limit_arrow_batch_size,
    join_findings,
    select_with_key,
    checkpoint_stage,
)
from realmlake.plans.components import connected_components, union_edges
from realmlake.plans.joins import salted_join, skew_join

# Chunk sizes that bound task memory: texts per pair matrix chunk, and shingles per membership matrix.
_ROWS_PER_CHUNK = 64
_MATRIX_COLUMNS = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH and pruning settings for near-duplicate detection.

    With the defaults, LSH banding misses a pair exactly at the threshold three times in a million, and pruning has a
    similar false negative rate. ``block_texts`` and ``block_shingles`` control task size and do not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    values_per_look: int = 32
    tolerance: float = 1e-6
    block_texts: int = 1024
    block_shingles: int = 500_000

    @property
    def values(self) -> int:
        return self.bands * self.band_values

    def least_matches(self, n_compared: int) -> int:
        """Return the minimum number of matches among ``n_compared`` MinHash values needed to pass pruning.

        A pair passes if its posterior probability of reaching the threshold is at least ``tolerance``. Under a uniform
        prior, that probability after m matches equals P(Binomial(n_compared + 1, threshold) <= m).
        """
        trials, p = n_compared + 1, self.threshold
        posteriors = accumulate(
            comb(trials, m) * p**m * (1 - p) ** (trials - m) for m in range(n_compared)
        )
        return sum(posterior < self.tolerance for posterior in posteriors)


def near_duplicate_classes(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the ``class_id``, ``n_links`` and ``class_size`` of each input row (``doc_id``, ``text``).

    Two rows are linked if the Jaccard similarity of their shingles reaches the threshold. Shingles are built from
    lowercased words delimited by ASCII whitespace. A class is a connected component of linked rows, identified by its
    smallest ``doc_id``.

    A text shorter than the shingle size forms a single shingle, and long texts are not truncated. A null or blank text
    has no links and forms a singleton class. Repeated rows count as ordinary duplicates. IDs may be non-unique or null;
    a class with only null IDs has a null ``class_id``. The threshold is inclusive. Empty input produces empty output.
    Other columns are ignored.
    """
    signatures = _compute_signatures(documents, similarity)
    classes = _assign_duplicate_classes(
        documents, _deduplicate_texts(signatures), similarity
    )
    return skew_join(
        signatures.select("doc_id", "text_id"), classes, ["text_id"], "left"
    ).selectExpr(
        "doc_id",
        "coalesce(class_first.doc_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(class_size, 1) AS class_size",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ID in each class from ``near_duplicate_classes``, preserving all columns.

    Rows with the same ID and text are deduplicated even if the text is null or blank.
    """
    signatures = _compute_signatures(documents, similarity)
    classes = _assign_duplicate_classes(
        documents, _deduplicate_texts(signatures), similarity
    )
    canonical_keys = (
        classes.where("first = class_first").select("first.*").select(*KEY_COLUMNS)
    )
    retained_keys = checkpoint_stage(
        canonical_keys.union(signatures.where("shingles = 0").select(*KEY_COLUMNS))
    )
    unique_documents = select_with_key(
        documents, "struct(*) AS document"
    ).dropDuplicates(KEY_COLUMNS)
    return unique_documents.join(retained_keys, KEY_COLUMNS, "left_semi").select(
        "document.*"
    )


def find_similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each similar pair of distinct texts as ``doc_id``, ``other_id`` and their ``jaccard`` similarity.

    Each text is identified by its smallest ID. Unlike ``near_duplicate_classes``, the output grows quadratically with
    the size of a near-duplicate group.
    """
    tiles = _build_candidate_tiles(
        documents,
        _deduplicate_texts(_compute_signatures(documents, similarity)),
        similarity,
    )
    pairs = tiles.mapInArrow(
        partial(_list_links, similarity), "a bigint, b bigint, jaccard double"
    )
    return pairs.selectExpr(
        "if(b < a, b, a) AS doc_id", "if(b < a, a, b) AS other_id", "jaccard"
    )


def _compute_signatures(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    keyed_documents = select_with_key(
        documents,
        "bigint(doc_id) AS doc_id",
        "unhex(md5(coalesce(text, ''))) AS text_id",
        "text",
    )
    schema = "key_id bigint, key_text int, doc_id bigint, text_id binary, shingles bigint, signature binary"
    return checkpoint_stage(
        limit_arrow_batch_size(keyed_documents).mapInArrow(
            partial(_compute_batch_signatures, similarity), schema
        )
    )


def _deduplicate_texts(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct non-blank text, with its row count (``copies``) and canonical row (``first``)."""
    canonical_row_sql = (
        "min(struct(doc_id IS NULL AS unnamed, key_id, key_text, doc_id))"
    )
    group_keys = ["text_id", "shingles", "signature"]
    return checkpoint_stage(
        aggregate_by(
            signatures.where("shingles > 0"),
            group_keys,
            copies="count(*)",
            first=canonical_row_sql,
        )
    )


def _assign_duplicate_classes(
    documents: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    tiles = _build_candidate_tiles(documents, texts, similarity)
    tile_links = checkpoint_stage(
        tiles.mapInArrow(
            partial(_count_links, similarity),
            "text_id binary, root binary, links bigint",
        )
    )
    components = connected_components(
        tile_links.where("text_id != root").selectExpr("text_id AS a", "root AS b")
    )
    link_counts = aggregate_by(tile_links, ["text_id"], links="sum(links)")
    members = texts.join(
        link_counts.join(components.withColumnRenamed("node", "text_id"), "text_id"),
        "text_id",
        "left",
    )
    members = derive(
        members,
        component="coalesce(component, text_id)",
        n_links="copies - 1 + coalesce(links, 0)",
    )
    members = checkpoint_stage(
        members.select("text_id", "component", "first", "copies", "n_links")
    )
    class_stats = aggregate_by(
        members, ["component"], class_first="min(first)", class_size="sum(copies)"
    )
    return skew_join(members, class_stats, ["component"])


def _build_candidate_tiles(
    documents: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Fetch only the texts that still have a candidate after pruning, sorted by tile and row index (``seat``)."""
    tile_signatures = (
        _replicate_signatures_to_tiles(texts, similarity)
        .repartition("tile")
        .sortWithinPartitions("tile", "block")
    )
    schema = "tile bigint, text_id binary, seat bigint, partners binary"
    candidates = checkpoint_stage(
        tile_signatures.mapInArrow(partial(_prune_tiles, similarity), schema)
    )
    candidate_keys = checkpoint_stage(
        texts.join(candidates, "text_id", "left_semi").select(
            "text_id", "copies", "first.*"
        )
    )
    candidate_texts = (
        join_findings(select_with_key(documents, "text"), candidate_keys)
        .select("text_id", "doc_id", "copies", "text")
        .distinct()
    )
    return (
        candidates.join(candidate_texts, "text_id")
        .repartition("tile")
        .sortWithinPartitions("tile", "seat")
    )


def _replicate_signatures_to_tiles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Replicate each text's signature to every tile that includes its block."""
    band_bytes = 2 * similarity.band_values
    band_keys = (
        f"xxhash64({i}, substring(signature, {i * band_bytes + 1}, {band_bytes}))"
        for i in range(similarity.bands)
    )
    text_buckets = texts.selectExpr(
        "text_id", f"explode(array({', '.join(band_keys)})) AS bucket"
    )
    bucket_members = checkpoint_stage(
        skew_join(
            text_buckets,
            text_buckets.groupBy("bucket").count().where("count > 1"),
            ["bucket"],
        )
    )
    primary_buckets = checkpoint_stage(
        _assign_primary_buckets(bucket_members).join(
            texts.select("text_id", "shingles", "signature"), "text_id"
        )
    )
    block_fraction_sql = f"greatest(shingles / {similarity.block_shingles}, 1 / {similarity.block_texts})"
    block_assignments = skew_join(
        primary_buckets,
        aggregate_by(
            primary_buckets, ["home"], blocks=f"ceil(sum({block_fraction_sql}))"
        ),
        ["home"],
    )
    block_assignments = checkpoint_stage(
        block_assignments.selectExpr(
            "text_id",
            "signature",
            "xxhash64(home, pmod(hash(text_id), blocks)) AS block",
        )
    )
    bucket_blocks = checkpoint_stage(
        bucket_members.join(block_assignments, "text_id")
        .select("bucket", "block")
        .distinct()
    )
    block_pairs = salted_join(
        bucket_blocks, bucket_blocks.withColumnRenamed("block", "other"), ["bucket"]
    )
    tile_signatures = salted_join(
        block_pairs.select("block", "other").distinct(), block_assignments, ["block"]
    )
    tile_id_sql = "xxhash64(least(block, other), greatest(block, other)) AS tile"
    return tile_signatures.selectExpr(tile_id_sql, "block", "text_id", "signature")


def _assign_primary_buckets(bucket_members: DataFrame) -> DataFrame:
    """Assign each text a primary bucket (``home``), shared by nearly all of its group to reduce block and tile counts.

    For each text, find its largest bucket, then choose the largest bucket that any member of that bucket belongs to.
    """
    largest_buckets = aggregate_by(
        bucket_members, ["text_id"], largest="max(struct(count, bucket))"
    )
    primary_buckets = aggregate_by(
        bucket_members.join(largest_buckets, "text_id"),
        ["bucket"],
        home="max(largest).bucket",
    )
    return skew_join(
        largest_buckets.select("text_id", "largest.bucket"), primary_buckets, ["bucket"]
    ).select("text_id", "home")


def _compute_batch_signatures(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its shingle count and a signature made of the low 16 bits of each MinHash value."""
    for batch in batches:
        for rows in iter_text_slices(batch["text"]):
            shingles, counts = hash_shingles(
                batch["text"][rows], similarity.shingle_words
            )
            minhashes = compute_minhashes(shingles, counts, similarity.values).astype(
                np.uint16
            )
            output_batch = (
                batch[rows]
                .drop_columns("text")
                .append_column("shingles", pa.array(counts))
            )
            yield output_batch.append_column("signature", _pack_rows(minhashes))


def _pack_rows(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _unpack_rows(column: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def _prune_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Prune unlikely pairs from each tile and yield the texts that still have a candidate.

    ``seat`` is the text's row index in the pruned tile, and ``partners`` is a bitmap of its candidates at later indices.
    """
    prefix_lengths = range(
        similarity.values_per_look, similarity.values + 1, similarity.values_per_look
    )
    min_matches_by_length = {
        n_compared: similarity.least_matches(n_compared)
        for n_compared in prefix_lengths
    }
    for tile in rebatch_by_key(batches, "tile"):
        minhashes = np.ascontiguousarray(_unpack_rows(tile["signature"], np.uint16).T)
        candidate_mask = _build_candidate_mask(
            minhashes.reshape(similarity.bands, -1, len(tile)), tile["block"].to_numpy()
        )
        for left, right in _iter_candidate_pairs(candidate_mask):
            candidate_mask[left, right], matches = False, np.zeros(len(left), np.int16)
            for n_compared, min_matches in min_matches_by_length.items():
                for minhash in minhashes[
                    n_compared - similarity.values_per_look : n_compared
                ]:
                    matches += minhash[left] == minhash[right]
                is_candidate = matches >= min_matches
                left = left[is_candidate]
                right = right[is_candidate]
                matches = matches[is_candidate]
            candidate_mask[left, right] = True
        if candidate_mask.any():
            candidate_indices = np.flatnonzero(
                candidate_mask.any(axis=0) | candidate_mask.any(axis=1)
            )
            bitmaps = _pack_rows(
                np.packbits(
                    candidate_mask[candidate_indices][:, candidate_indices], axis=1
                )
            )
            output_batch = tile.select(["tile", "text_id"]).take(candidate_indices)
            yield output_batch.append_column(
                "seat", pa.array(np.arange(len(candidate_indices)))
            ).append_column("partners", bitmaps)


def _build_candidate_mask(bands: np.ndarray, block_ids: np.ndarray) -> np.ndarray:
    """Return an upper-triangular mask of the pairs that match in at least one band.

    Pairs are formed across the tile's two blocks, or within the block if the tile has only one.
    """
    band_keys = np.zeros((len(bands), len(block_ids)), np.uint64)
    for position in range(bands.shape[1]):
        band_keys = mix64(band_keys + bands[:, position])
    last_block_start = find_run_starts(block_ids)[-1]
    candidate_mask = np.zeros((len(block_ids), len(block_ids)), bool)
    rows = slice(last_block_start or len(block_ids))
    columns = slice(last_block_start, None)
    for key in band_keys:
        candidate_mask[rows, columns] |= key[rows, None] == key[columns]
    return np.triu(candidate_mask, 1)


def _iter_candidate_pairs(
    candidate_mask: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row and column indices of the mask's nonzero entries, one chunk of rows at a time."""
    for start in range(0, len(candidate_mask), _ROWS_PER_CHUNK):
        left, right = np.nonzero(candidate_mask[start : start + _ROWS_PER_CHUNK])
        if len(left):
            yield left + start, np.ascontiguousarray(right)


def _verify_candidates(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row indices and exact Jaccard similarity of the candidate pairs that reach the threshold, in chunks."""
    candidate_mask = np.unpackbits(_unpack_rows(tile["partners"], np.uint8), axis=1)
    shingle_sets = []
    for rows in iter_text_slices(tile["text"]):
        shingles, counts = hash_shingles(tile["text"][rows], similarity.shingle_words)
        shingle_sets += [
            hashes[find_run_starts(hashes)]
            for hashes in map(
                np.sort, np.split(shingles, counts_to_offsets(counts)[1:-1])
            )
        ]
    set_sizes = np.array([len(hashes) for hashes in shingle_sets])
    # With few candidates, pairwise intersection is faster than computing the full matrix.
    intersection_matrix = (
        _compute_intersection_sizes(shingle_sets)
        if np.count_nonzero(candidate_mask) > 4 * len(shingle_sets)
        else None
    )
    for left, right in _iter_candidate_pairs(candidate_mask):
        if intersection_matrix is None:
            intersection_sizes = np.array(
                [
                    len(
                        np.intersect1d(
                            shingle_sets[a], shingle_sets[b], assume_unique=True
                        )
                    )
                    for a, b in zip(left, right)
                ]
            )
        else:
            intersection_sizes = intersection_matrix[left, right]
        jaccard = intersection_sizes / (
            set_sizes[left] + set_sizes[right] - intersection_sizes
        )
        meets_threshold = jaccard >= similarity.threshold
        yield left[meets_threshold], right[meets_threshold], jaccard[meets_threshold]


def _compute_intersection_sizes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute the pairwise intersection sizes of sorted sets by multiplying membership matrices.

    Only the off-diagonal entries are valid.
    """
    shingles = np.sort(np.concatenate(shingle_sets))
    shared_shingles = shingles[1:][shingles[1:] == shingles[:-1]]
    shared_shingles = shared_shingles[find_run_starts(shared_shingles)]
    intersection_matrix = np.zeros((len(shingle_sets), len(shingle_sets)), np.int32)
    for start in range(0, len(shared_shingles), _MATRIX_COLUMNS):
        columns = shared_shingles[start : start + _MATRIX_COLUMNS]
        membership_rows = [
            hashes.take(np.searchsorted(hashes, columns), mode="clip") == columns
            for hashes in shingle_sets
        ]
        membership = np.array(membership_rows, np.float32)
        for row in range(0, len(shingle_sets), _ROWS_PER_CHUNK):
            intersection_matrix[row : row + _ROWS_PER_CHUNK] += (
                membership[row : row + _ROWS_PER_CHUNK] @ membership.T
            ).astype(np.int32)
    return intersection_matrix


def _count_links(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each linked text's number of linked rows and its connected component ``root``, both local to the tile."""
    for tile in rebatch_by_key(batches, "tile"):
        copy_counts = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for left, right, _ in _verify_candidates(tile, similarity):
            np.add.at(link_counts, np.r_[left, right], copy_counts[np.r_[right, left]])
            roots = union_edges(roots, left, right)
        output_batch = pa.record_batch(
            {
                "text_id": tile["text_id"],
                "root": tile["text_id"].take(roots),
                "links": link_counts,
            }
        )
        yield output_batch.filter(link_counts > 0)


def _list_links(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in rebatch_by_key(batches, "tile"):
        for left, right, jaccard in _verify_candidates(tile, similarity):
            yield pa.record_batch(
                {
                    "a": tile["doc_id"].take(left),
                    "b": tile["doc_id"].take(right),
                    "jaccard": jaccard,
                }
            )
