"""SentencePiece segmentation lattice with Viterbi and n-best decoding.

Scores are log-probabilities stored as integer millionths, so sums and tie comparisons are exact.
"""

import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from ledgerflow.llm.arrays import sizes_to_offsets, get_string_buffers
from ledgerflow.llm.hash_table import HashTable
from ledgerflow.llm.pretokens import SPACE_MARKER, TokenizerFile

SCORE_UNIT = 1e-6
# Sentinel margin for a string that has only one segmentation.
NO_ALTERNATIVE_MARGIN = 2**31 - 1
_UNREACHABLE_SCORE = -(2**61)
# An out-of-vocabulary character scores this much below the rarest piece.
_UNKNOWN_PENALTY = 10.0
_CODE_POINT_BITS = 21


class Vocabulary:
    """The pieces of a SentencePiece model, with their scores, their bytes and a lookup trie.

    Unigram models provide log-probabilities. BPE models only provide ranks, so their probabilities
    are derived from the ranks using Zipf's law.
    """

    def __init__(self, file: TokenizerFile) -> None:
        model = SentencePieceProcessor(model_proto=file.content)
        self.unknown = model.unk_id()
        self.pieces: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        piece_bytes = [b""] * model.get_piece_size()
        piece_bytes[self.unknown] = "\ufffd".encode()
        for piece_id in range(len(piece_bytes)):
            piece = model.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
            if model.is_byte(piece_id):
                piece_bytes[piece_id] = bytes.fromhex(piece[3:5])
                self._byte_ids[piece_bytes[piece_id][0]] = piece_id
            elif not (
                model.is_control(piece_id)
                or model.is_unused(piece_id)
                or piece_bytes[piece_id]
            ):
                piece_bytes[piece_id] = piece.encode()
                self.pieces[piece] = piece_id
        if any(" " in piece.lstrip(" ") for piece in self.pieces):
            raise ValueError("Pieces that reach across words are not supported.")
        self._spellings = pa.array(piece_bytes, pa.large_binary())
        self.longest = max(map(len, self.pieces))
        self.scores = self._scores(model)
        self.children, self.piece_at_node = _build_trie(self.pieces)

    def fallback(self, character: str) -> list[int]:
        """Encode an out-of-vocabulary character with byte fallback, or as the unknown id without it."""
        if not self._byte_ids:
            return [self.unknown]
        return [self._byte_ids[byte] for byte in character.encode()]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each id sequence to text, removing the leading space added during encoding."""
        data, byte_offsets = get_string_buffers(self._spellings.take(ids))
        texts = (
            data[start:end].tobytes() for start, end in pairwise(byte_offsets[offsets])
        )
        return [text.removeprefix(b" ").decode(errors="replace") for text in texts]

    def _scores(self, model: SentencePieceProcessor) -> np.ndarray:
        """Return a score per id, plus a trailing entry for the sentinel id -1 (no piece)."""
        piece_ids = list(self.pieces.values())
        log_probs = np.array([model.get_score(piece_id) for piece_id in piece_ids])
        if np.array_equal(log_probs, log_probs.round()):
            weights = 1 / np.arange(1, len(piece_ids) + 1)
            log_probs = np.log(weights / weights.sum())
        scores = np.zeros(model.get_piece_size() + 1, np.int64)
        scores[piece_ids] = (log_probs / SCORE_UNIT).round()
        lead_byte_ids = [
            piece_id for byte, piece_id in self._byte_ids.items() if byte & 0xC0 != 0x80
        ]
        scores[[self.unknown, *lead_byte_ids]] = round(
            (log_probs.min() - _UNKNOWN_PENALTY) / SCORE_UNIT
        )
        scores[-1] = _UNREACHABLE_SCORE
        return scores


@lru_cache(maxsize=1)
def vocabulary_for(file: TokenizerFile) -> Vocabulary:
    """Return the vocabulary for a tokenizer file, cached per process."""
    return Vocabulary(file)


class Lattice:
    """A segmentation lattice over concatenated strings, with forward Viterbi scores.

    ``edges[end, length - 1]`` is the id of the piece of that length ending at ``end``, or -1.
    ``forward[end]`` is the best score of any path from position 0 to ``end``. Pieces never cross
    string boundaries.
    """

    def __init__(self, vocabulary: Vocabulary, strings: list[str]) -> None:
        self._vocabulary = vocabulary
        self._text = "".join(strings)
        self.bounds = sizes_to_offsets([len(string) for string in strings])
        self._find_edges()
        self._run_viterbi()

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened best-path ids, per-string offsets and margins over the second best."""
        on_path = np.zeros(len(self.forward), bool)
        starts, ends = self._cuts[:-1], self._cuts[1:]
        while len(ends):
            on_path[ends] = True
            ends = ends - self._last_length[ends]
            starts, ends = starts[ends > starts], ends[ends > starts]
        ends = np.flatnonzero(on_path)
        piece_ids = self.edges[ends, self._last_length[ends] - 1]

        margins = np.full(len(self.bounds) - 1, NO_ALTERNATIVE_MARGIN)
        np.minimum.at(
            margins, np.searchsorted(self.bounds, ends) - 1, self._margin[ends]
        )

        unknown_indices = np.flatnonzero(piece_ids == self._vocabulary.unknown)
        fallbacks = [
            self._vocabulary.fallback(self._text[end - 1])
            for end in ends[unknown_indices]
        ]
        id_counts = np.ones(len(piece_ids), np.int64)
        id_counts[unknown_indices] = [len(ids) for ids in fallbacks]
        ids = np.repeat(piece_ids, id_counts)
        ids[ids == self._vocabulary.unknown] = [
            piece_id for fallback_ids in fallbacks for piece_id in fallback_ids
        ]
        return (
            ids,
            sizes_to_offsets(id_counts)[
                np.searchsorted(ends, self.bounds, side="right")
            ],
            margins,
        )

    def ranked_paths(
        self, string_index: int
    ) -> Iterator[tuple[int, list[tuple[int, int]]]]:
        """Yield all paths through one string, best first, as ``(score, [(id, end), ...])``.

        Runs A* search backward from the end of the string. The forward score is an exact
        heuristic, so paths complete in score order with no wasted expansions. Ties go to the path
        nearest the start, consistent with :meth:`best_paths`.
        """
        string_start, string_end = self.bounds[string_index : string_index + 2].tolist()
        forward = (
            self.forward[string_start : string_end + 1] - self.forward[string_start]
        ).tolist()
        rows, columns = np.nonzero(self.edges[string_start + 1 : string_end + 1] >= 0)
        piece_ids = self.edges[string_start + 1 + rows, columns]
        incoming_edges: list[list] = [[] for _ in forward]
        edge_fields = (
            rows + 1,
            rows - columns,
            piece_ids,
            self._vocabulary.scores[piece_ids],
        )
        for end, *edge in zip(*(field.tolist() for field in edge_fields), strict=True):
            incoming_edges[end].append(edge)

        tiebreaker = count()
        heap = [(-forward[-1], string_end - string_start, next(tiebreaker), 0, None)]
        while heap:
            _, end, _, score, path = heapq.heappop(heap)
            if end == 0:
                yield score, self._unlinked(path, string_start)
            for start, piece_id, edge_score in incoming_edges[end]:
                estimate = forward[start] + edge_score + score
                extended_path = (piece_id, end, path)
                heapq.heappush(
                    heap,
                    (
                        -estimate,
                        start,
                        next(tiebreaker),
                        edge_score + score,
                        extended_path,
                    ),
                )

    def _unlinked(self, path: tuple | None, string_start: int) -> list[tuple[int, int]]:
        steps = []
        while path:
            piece_id, end, path = path
            if piece_id == self._vocabulary.unknown:
                fallback_ids = self._vocabulary.fallback(
                    self._text[string_start + end - 1]
                )
                steps.extend((fallback_id, end) for fallback_id in fallback_ids)
            else:
                steps.append((piece_id, end))
        return steps

    def _find_edges(self) -> None:
        """Traverse the trie from all positions at once, recording edges and cut points no piece spans."""
        vocabulary = self._vocabulary
        code_points = np.frombuffer(self._text.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        self.edges = np.full((len(code_points) + 1, vocabulary.longest), -1, np.int32)
        self.edges[1:, 0] = vocabulary.unknown
        is_interior = np.ones(len(code_points) + 1, bool)
        is_interior[self.bounds] = False
        starts = np.arange(len(code_points))
        nodes = np.zeros(len(code_points), np.uint64)
        max_ends = starts + 1
        for length in range(1, vocabulary.longest + 1):
            transition_keys = (
                nodes << np.uint64(_CODE_POINT_BITS) | code_points[starts + length - 1]
            )
            nodes = vocabulary.children.get(transition_keys)
            piece_ids = vocabulary.piece_at_node[nodes]
            ends = starts + length
            matched = np.flatnonzero(piece_ids >= 0)
            self.edges[ends[matched], length - 1] = piece_ids[matched]
            max_ends[starts[matched]] = ends[matched]
            active = np.flatnonzero((nodes > 0) & is_interior[ends])
            starts = starts[active]
            nodes = nodes[active].astype(np.uint64)
        positions = np.arange(1, len(code_points) + 1)
        self._cuts = np.append(
            0, positions[np.maximum.accumulate(max_ends) == positions]
        )

    def _run_viterbi(self) -> None:
        """Run Viterbi on all segments between cut points at once, then accumulate their scores."""
        size = len(self.edges)
        scores = self._vocabulary.scores
        local_scores = np.zeros(size, np.int64)
        segment_totals = np.zeros(size, np.int64)
        self._last_length, self._margin = np.zeros(size, np.int64), np.zeros(
            size, np.int64
        )
        positions = self._cuts[:-1]
        ends = self._cuts[1:]
        depth = 0
        while len(positions):
            positions = positions + 1
            depth = min(depth + 1, self._vocabulary.longest)
            lengths = np.arange(depth, 0, -1)
            segment_indices = np.arange(len(positions))
            candidates = (
                local_scores[positions - lengths[:, None]]
                + scores[self.edges[positions, depth - 1 :: -1].T]
            )
            best_indices = candidates.argmax(axis=0)
            best_scores = candidates[best_indices, segment_indices]
            candidates[best_indices, segment_indices] = _UNREACHABLE_SCORE
            self._last_length[positions] = lengths[best_indices]
            self._margin[positions] = np.minimum(
                best_scores - candidates.max(axis=0), NO_ALTERNATIVE_MARGIN
            )
            done = positions == ends
            segment_totals[positions[done]] = best_scores[done]
            positions, ends = positions[~done], ends[~done]
            local_scores[positions] = best_scores[~done]
        self.forward = np.cumsum(segment_totals) + local_scores


def _build_trie(pieces: dict[str, int]) -> tuple[HashTable, np.ndarray]:
    """Return the ``(node, code point) -> child`` table and each node's piece id, or -1 if none."""
    children: dict[int, int] = {}
    terminal_nodes = []
    for piece in pieces:
        node = 0
        for character in piece:
            node = children.setdefault(
                node << _CODE_POINT_BITS | ord(character), len(children) + 1
            )
        terminal_nodes.append(node)
    piece_at_node = np.full(len(children) + 1, -1, np.int32)
    piece_at_node[terminal_nodes] = list(pieces.values())
    transition_keys = np.fromiter(children, np.uint64)
    nodes = np.fromiter(children.values(), np.int32)
    return HashTable(transition_keys, nodes), piece_at_node
