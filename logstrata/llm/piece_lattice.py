"""Vectorized segmentation lattice for sampling subword tokenizations of a batch of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from logstrata.llm.arrays import Ragged, splitmix64, offsets_from_sizes, run_start_mask

NO_PIECE = -1
_SPACE_MARK = "▁"
_ZIPF_OFFSET = 10
_MAX_PROBABILITY_WEIGHT = 2**30


class Vocabulary:
    """The pieces of a SentencePiece model as a trie, with a log probability for each.

    Unigram model scores are already log probabilities. A BPE model only ranks its pieces, so
    their probabilities are derived from those ranks using Zipf's law.
    """

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        piece_texts = {
            id_: processor.id_to_piece(id_).replace(_SPACE_MARK, " ")
            for id_ in ids
            if not any(check(id_) for check in special_checks)
        }
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError("lossless encoding needs a model with byte fallback")
        bytes_by_id = {id_: text.encode() for id_, text in piece_texts.items()}
        bytes_by_id |= {id_: bytes([byte]) for byte, id_ in enumerate(byte_ids)}
        piece_bytes = [bytes_by_id.get(id_, b"") for id_ in ids]

        self.unknown_id = processor.unk_id()
        self.byte_ids = np.array(byte_ids, np.int32)
        self.spellings = Ragged.of_sizes(
            np.frombuffer(b"".join(piece_bytes), np.uint8),
            np.array([len(piece) for piece in piece_bytes]),
        )
        self.log_probabilities = _log_probabilities(
            np.array(processor.get_score(list(ids))), piece_texts
        )
        self._build_trie(piece_texts)
        self._note_pairs(piece_texts)

    def may_join(self, code_points: np.ndarray) -> np.ndarray:
        """Return whether each pair of adjacent characters occurs in any vocabulary piece."""
        classes = self._class_of[code_points]
        return self._joined.ravel()[classes[:-1] * len(self._joined) + classes[1:]]

    def occurrences(self, chunks: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the last position, length and id of every piece in the chunks, longest first.

        Out-of-vocabulary characters map to the unknown id.
        """
        starts = np.arange(len(chunks.values))
        remaining = np.repeat(chunks.offsets[1:], chunks.sizes) - starts
        char_ids = np.full(len(starts), self.unknown_id, np.int32)
        matches = [(starts, np.ones(len(starts), np.int32), char_ids)]
        nodes = starts * 0
        length = 0
        while len(starts):
            edges = nodes << 21 | chunks.values[starts + length]
            nodes = (
                pc.index_in(edges, self._edges).fill_null(0).to_numpy().astype(np.int64)
            )
            pieces, length = self._piece_at[nodes], length + 1
            matched = np.flatnonzero(pieces != NO_PIECE)
            if length == 1:
                char_ids[matched] = pieces[matched]
            else:
                lengths = np.full(len(matched), length, np.int32)
                matches.append((starts[matched] + length - 1, lengths, pieces[matched]))
            active = np.flatnonzero((nodes > 0) & (remaining[starts] > length))
            starts, nodes = starts[active], nodes[active]
        return tuple(np.concatenate(column[::-1]) for column in zip(*matches))

    def _build_trie(self, piece_texts: dict[int, str]) -> None:
        """Build the trie. A node's id indexes its incoming edge, a packed (parent, code point)."""
        node_by_edge, piece_by_node = {-1: 0}, {}
        for id_, text in piece_texts.items():
            node = 0
            for character in text:
                node = node_by_edge.setdefault(
                    node << 21 | ord(character), len(node_by_edge)
                )
            piece_by_node[node] = id_
        self._edges = pa.array(list(node_by_edge), pa.int64())
        self._piece_at = np.full(len(node_by_edge), NO_PIECE, np.int32)
        self._piece_at[list(piece_by_node)] = list(piece_by_node.values())

    def _note_pairs(self, piece_texts: dict[int, str]) -> None:
        bigrams = {
            (ord(a), ord(b)) for text in piece_texts.values() for a, b in pairwise(text)
        }
        bigrams = np.array(list(bigrams), np.int64).reshape(-1, 2)
        code_points = np.unique(bigrams)
        self._class_of = np.zeros(0x110000, np.int32)
        self._class_of[code_points] = np.arange(len(code_points)) + 1
        self._joined = np.zeros((len(code_points) + 1,) * 2, bool)
        self._joined[tuple(self._class_of[bigrams].T)] = True


@dataclass(frozen=True)
class Lattice:
    """Each node's incoming arcs, with the probability that a path to the node ends in each arc.

    Node 0 is the start of every chunk. The arcs into node ``n`` begin at ``first_arc[n]``, and
    ``bound`` holds their cumulative probabilities as fixed-point integers.
    """

    final_node: np.ndarray
    first_arc: np.ndarray
    origin: np.ndarray
    length: np.ndarray
    piece: np.ndarray
    bound: np.ndarray

    @classmethod
    def filter_forward(
        cls, chunks: Ragged, vocabulary: Vocabulary, alpha: float
    ) -> "Lattice":
        """Build the lattice by summing path weights into each node, vectorized per depth."""
        depth = np.arange(len(chunks.values)) - np.repeat(
            chunks.offsets[:-1], chunks.sizes
        )
        node_after = np.empty(len(depth), np.int32)
        node_after[np.argsort(depth, kind="stable")] = np.arange(len(depth)) + 1
        last_pos, length, piece = vocabulary.occurrences(chunks)
        order = (
            np.sort(
                node_after[last_pos].astype(np.int64) << 32 | np.arange(len(last_pos))
            )
            & 2**32 - 1
        )
        last_pos = last_pos[order]
        length = length[order]
        piece = piece[order]
        target = node_after[last_pos]
        origin = np.where(length > depth[last_pos], 0, node_after[last_pos - length])
        first_arc = np.concatenate(
            [[0], np.flatnonzero(run_start_mask(target)), [len(target)]]
        )

        log_weight = alpha * vocabulary.log_probabilities[piece]
        forward = np.zeros(len(depth) + 1)
        for low, high in pairwise(
            (offsets_from_sizes(np.bincount(depth)) + 1).tolist()
        ):
            arcs = slice(first_arc[low], first_arc[high])
            log_weight[arcs] += forward[origin[arcs]]
            starts = first_arc[low:high] - arcs.start
            forward[low:high] = np.logaddexp.reduceat(log_weight[arcs], starts)

        # Integer sums are exact, so a chunk's probabilities don't depend on the rest of the batch.
        cumulative = offsets_from_sizes(
            (np.exp(log_weight - forward[target]) * _MAX_PROBABILITY_WEIGHT).astype(
                np.int64
            )
        )
        bound = (cumulative[1:] - cumulative[first_arc[target]]).astype(np.int32)
        bound[first_arc[2:] - 1] = _MAX_PROBABILITY_WEIGHT
        return cls(
            node_after[chunks.offsets[1:] - 1], first_arc, origin, length, piece, bound
        )

    def sample_backward(
        self, chunk_ids: np.ndarray, ends: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Sample a path per chunk occurrence; return the piece ending at each character, if any.

        Each draw hashes the occurrence's seed and the position, so no RNG state is needed.
        """
        pieces = np.full(ends[-1], NO_PIECE, np.int32)
        nodes = self.final_node[chunk_ids]
        positions = ends - 1
        while len(nodes):
            draws = (
                splitmix64(seeds + positions) % np.uint64(_MAX_PROBABILITY_WEIGHT)
            ).astype(np.int32)
            arcs = self.first_arc[nodes]
            pending = np.flatnonzero(draws >= self.bound[arcs])
            while len(pending):
                arcs[pending] += 1
                pending = pending[draws[pending] >= self.bound[arcs[pending]]]
            pieces[positions] = self.piece[arcs]
            nodes = self.origin[arcs]
            active = np.flatnonzero(nodes)
            positions = positions[active] - self.length[arcs[active]]
            nodes, seeds = nodes[active], seeds[active]
        return pieces


def _log_probabilities(scores: np.ndarray, piece_texts: dict[int, str]) -> np.ndarray:
    ids = np.array(list(piece_texts))
    if np.array_equal(scores, np.rint(scores)):
        is_char = np.array([len(text) == 1 for text in piece_texts.values()])
        # Merged pieces and single characters are each listed in descending order of frequency.
        weights = 1 / (
            np.where(is_char, np.cumsum(is_char), np.cumsum(~is_char)) + _ZIPF_OFFSET
        )
        scores[ids] = np.log(weights / weights.sum())
    log_probabilities = np.full(len(scores), scores[ids].min())
    log_probabilities[ids] = scores[ids]
    return log_probabilities
