"""Subword segmentation by Viterbi search: piece occurrences form the edges of a lattice, relaxed left to right."""

from collections.abc import Callable, Sequence
from functools import cache, lru_cache
from itertools import pairwise, takewhile
from math import inf

import numpy as np
import pyarrow as pa

from claimtide.llm.batches import lengths_to_offsets
from claimtide.llm.suffixes import Patterns, concatenate

# Sentinel piece id for an edge over an out-of-vocabulary character. Also marks the start of a word.
NO_PIECE = -1

# A unigram model scores an unknown character as the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0

_MIN_EDGES_TO_VECTORIZE = 64

WeightFunction = Callable[[int, int], float]


def find_best_paths(
    words: Sequence[str],
    pieces: Patterns,
    weight_fn: WeightFunction,
    whole_piece_ids: Sequence[int] = (),
) -> pa.ListArray:
    """Segment each word into the pieces that maximize the sum of ``weight_fn(prev_piece_id, piece_id)``.

    An out-of-vocabulary character is emitted as the bitwise complement of its code point. Ties between paths
    to a position go to the longest last piece. Pieces in ``whole_piece_ids`` are selected wherever they occur,
    with overlaps resolved by leftmost-longest match.
    """
    codes, word_offsets = concatenate(words)
    lengths = np.append(pieces.lengths, 1).astype(np.int32)
    starts, piece_ids = pieces.occurrences(codes)
    is_unknown = codes > 0
    is_unknown[starts[lengths[piece_ids] == 1]] = False
    starts = np.append(starts, np.flatnonzero(is_unknown).astype(np.int32))
    piece_ids = np.pad(
        piece_ids, (0, len(starts) - len(piece_ids)), constant_values=NO_PIECE
    )
    if whole_piece_ids:
        edge_mask = _whole_piece_edge_mask(
            starts,
            starts + lengths[piece_ids],
            np.isin(piece_ids, whole_piece_ids),
            len(codes),
        )
        starts = starts[edge_mask]
        piece_ids = piece_ids[edge_mask]

    pos_in_word = np.arange(len(codes)) - np.repeat(
        word_offsets[:-1], np.diff(word_offsets)
    )
    last_piece = _relax_edges(
        pos_in_word.astype(np.min_scalar_type(pos_in_word.max())),
        starts,
        starts + lengths[piece_ids],
        piece_ids,
        weight_fn,
    )
    on_path = _mark_reachable(
        word_offsets[1:] - 1,
        np.arange(len(codes)) - np.where(pos_in_word > 0, lengths[last_piece], 0),
    )
    ends = np.flatnonzero(on_path & (pos_in_word > 0))
    path_pieces = np.where(
        last_piece[ends] == NO_PIECE, -codes[ends - 1], last_piece[ends]
    )
    return pa.ListArray.from_arrays(np.searchsorted(ends, word_offsets), path_pieces)


def _whole_piece_edge_mask(
    starts: np.ndarray, ends: np.ndarray, is_whole: np.ndarray, n_positions: int
) -> np.ndarray:
    """Return a mask that keeps the leftmost-longest whole-piece edges and every edge that does not overlap them."""
    candidates = np.flatnonzero(is_whole)
    selected_edges = []
    is_covered = np.zeros(n_positions, bool)
    for edge in candidates[np.lexsort((-ends[candidates], starts[candidates]))]:
        if not is_covered[starts[edge]]:
            is_covered[starts[edge] : ends[edge]] = True
            selected_edges.append(edge)
    covered_prefix_sum = lengths_to_offsets(is_covered)
    edge_mask = covered_prefix_sum[starts] == covered_prefix_sum[ends]
    edge_mask[selected_edges] = True
    return edge_mask


def _relax_edges(
    pos_in_word: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    piece_ids: np.ndarray,
    weight_fn: WeightFunction,
) -> np.ndarray:
    """Return the last piece on the best path to each position, given each position's offset within its word.

    Edges are sorted by start offset within the word. Edges with the same offset belong to different words or
    end at different positions, so they are relaxed in one vectorized batch. Once only a few long words remain,
    the rest are relaxed in a scalar loop.
    """
    best_score = np.where(pos_in_word == 0, 0.0, -inf)
    last_piece = np.full(len(pos_in_word), NO_PIECE, np.int32)
    order, n_relaxed = np.argsort(pos_in_word[starts], kind="stable"), 0
    for batch_size in takewhile(
        lambda count: count >= _MIN_EDGES_TO_VECTORIZE, np.bincount(pos_in_word[starts])
    ):
        edges, n_relaxed = (
            order[n_relaxed : n_relaxed + batch_size],
            n_relaxed + batch_size,
        )
        pairs = pa.array(
            np.column_stack([last_piece[starts[edges]], piece_ids[edges]]).view(
                np.int64
            )[:, 0]
        ).dictionary_encode()
        distinct_pairs = (
            pairs.dictionary.to_numpy().view(np.int32).reshape(-1, 2).T.tolist()
        )
        path_scores = (
            best_score[starts[edges]]
            + np.fromiter(map(weight_fn, *distinct_pairs), float)[
                pairs.indices.to_numpy()
            ]
        )
        is_better = path_scores > best_score[ends[edges]]
        edges = edges[is_better]
        best_score[ends[edges]], last_piece[ends[edges]] = (
            path_scores[is_better],
            piece_ids[edges],
        )
    best_score_view = memoryview(best_score)
    last_piece_view = memoryview(last_piece)
    for start, end, piece_id in zip(
        *(memoryview(values[order[n_relaxed:]]) for values in (starts, ends, piece_ids))
    ):
        path_score = best_score_view[start] + weight_fn(
            last_piece_view[start], piece_id
        )
        if path_score > best_score_view[end]:
            best_score_view[end], last_piece_view[end] = path_score, piece_id
    return last_piece


def _mark_reachable(origins: np.ndarray, backpointers: np.ndarray) -> np.ndarray:
    """Return a mask of the positions reachable from ``origins`` via ``backpointers``, using pointer doubling."""
    visited = np.zeros(len(backpointers), bool)
    while not visited[origins].all():
        visited[origins] = True
        origins = backpointers[visited]
        backpointers = backpointers[backpointers]
    return visited


def unigram_weight(scores: Sequence[float]) -> WeightFunction:
    """Return a weight function that scores each piece by its log probability, ignoring the previous piece."""
    weights = [*scores, min(scores) - _UNKNOWN_PENALTY]
    return lambda _, piece_id: weights[piece_id]


def bpe_merge_weight(
    pieces: Sequence[str], scores: Sequence[float], whole_piece_ids: Sequence[int] = ()
) -> WeightFunction:
    """Return a weight function under which only the byte-pair encoding (BPE) segmentation has a finite score.

    BPE produces a sequence of pieces if and only if it reproduces each adjacent pair from that pair's text.
    An edge therefore has weight 0 if no merge would cross its start boundary, and ``-inf`` otherwise.
    Pieces in ``whole_piece_ids`` are excluded from merges.
    """
    unmergeable_ids = {NO_PIECE, *whole_piece_ids}
    priorities = {
        piece: scores[id_]
        for id_, piece in enumerate(pieces)
        if piece and id_ not in unmergeable_ids
    }

    @cache
    def get_merge_states(piece_id: int) -> list[tuple[float, str, str]]:
        """Run BPE on the piece's characters and return (next merge priority, first symbol, last symbol) per step."""
        symbols, states = list(pieces[piece_id]), []
        while True:
            merge_priorities = [
                priorities.get(left + right, -inf) for left, right in pairwise(symbols)
            ]
            states.append(
                (max(merge_priorities, default=-inf), symbols[0], symbols[-1])
            )
            if states[-1][0] == -inf:
                return states
            merge_idx = merge_priorities.index(states[-1][0])
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]

    @lru_cache(maxsize=2**18)
    def compute_weight(prev_piece_id: int, piece_id: int) -> float:
        if piece_id in unmergeable_ids:
            return 0.0
        if get_merge_states(piece_id)[-1][1] != pieces[piece_id]:
            return -inf
        if prev_piece_id in unmergeable_ids:
            return 0.0
        left_states = iter(get_merge_states(prev_piece_id))
        right_states = iter(get_merge_states(piece_id))
        (left_priority, _, left_tail), (right_priority, right_head, _) = next(
            left_states
        ), next(right_states)
        # Merges with equal priority are applied leftmost first.
        while (
            not left_priority
            < priorities.get(left_tail + right_head, -inf)
            >= right_priority
        ):
            if left_priority == right_priority == -inf:
                return 0.0
            if left_priority >= right_priority:
                left_priority, _, left_tail = next(left_states)
            else:
                right_priority, right_head, _ = next(right_states)
        return -inf

    return compute_weight
