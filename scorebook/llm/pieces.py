"""Load a SentencePiece vocabulary as a table of pieces with the costs needed for lattice search.

In a unigram model, a piece's cost is its negative log probability, and a path's cost is the sum over its pieces.

A BPE model has no probabilities, only a merge order, but its encoding is still a best path: of all
segmentations of a word, it is the one whose merges, sorted by rank and then by position, are lexicographically
smallest. A piece's cost is therefore the list of merges that build it, and a path's cost is their sorted union.
This holds as long as no piece ranks ahead of its own parts, which BPE training guarantees.

The search does not need to compare whole lists. BPE processes the two sides of a boundary independently until
it merges across it, so that merge is the first difference between the best path overall and the best path with
that boundary. To compare two paths with different last boundaries, it is enough to check which one merges
across the other's boundary first.
"""

import os
from dataclasses import dataclass
from functools import lru_cache

import sentencepiece

# A merge is packed into one integer. From high to low bits: rank, start offset in the word, length.
START_UNIT = 1 << 10
_RANK_UNIT = START_UNIT << 31
_COST_UNIT = 1e-7


@dataclass(frozen=True)
class Vocabulary:
    """The model data needed for encoding and decoding. Spaces are stored literally, not as U+2581."""

    # Maps each piece that segmentation can produce to its id and cost.
    pieces: dict[str, tuple[int, list[int]]]
    # The bytes that each id decodes to.
    spellings: list[bytes]
    # The 256 byte-fallback ids used for unknown characters; empty if those map to ``unknown_id`` instead.
    byte_ids: list[int]
    unknown_id: int
    unknown_cost: list[int]
    is_bpe: bool
    # The dummy prefix that the model prepends to each text: a space or the empty string.
    prefix: str

    @property
    def id_bytes(self) -> int:
        """The number of bytes per packed id."""
        return 2 if len(self.spellings) <= 1 << 16 else 4

    def merge_ranks(self) -> dict[str, int]:
        """Return the rank of the final merge of each multi-character piece in a BPE model."""
        return {
            piece: merges[-1] // _RANK_UNIT
            for piece, (_, merges) in self.pieces.items()
            if merges
        }


@lru_cache(maxsize=4)
def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a unigram or BPE ``.model`` file, by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.

    Raises ``ValueError`` for a model that normalises text, since decoding could not undo that.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(path)
    sample_text = "A  ﬁ\n"
    prefix, found, _ = (
        model.normalize(sample_text).replace("▁", " ").partition(sample_text)
    )
    if not found:
        raise ValueError("only models that leave text as it is are supported")

    ids = range(model.get_piece_size())
    texts = [model.id_to_piece(piece_id).replace("▁", " ") for piece_id in ids]
    byte_ids = {
        int(texts[piece_id][1:-1], 16): piece_id
        for piece_id in ids
        if model.is_byte(piece_id)
    }
    is_special = [
        model.is_control(i)
        or model.is_unknown(i)
        or model.is_byte(i)
        or model.is_unused(i)
        for i in ids
    ]
    scores = {
        texts[piece_id]: model.get_score(piece_id)
        for piece_id in ids
        if not is_special[piece_id]
    }

    is_bpe = all(score.is_integer() for score in scores.values())
    if is_bpe:
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        ranks = {text: rank_by_score[score] for text, score in scores.items()}
        costs, unknown_cost = {text: _bpe_merges(text, ranks) for text in scores}, []
    else:
        costs = {text: [round(-score / _COST_UNIT)] for text, score in scores.items()}
        unknown_cost = [round((10 - min(scores.values())) / _COST_UNIT)]

    piece_bytes = [
        b"" if special else text.encode() for text, special in zip(texts, is_special)
    ]
    piece_bytes[model.unk_id()] = "�".encode()
    for byte, piece_id in byte_ids.items():
        piece_bytes[piece_id] = bytes([byte])
    pieces = {
        texts[i]: (i, costs[texts[i]])
        for i in ids
        if not is_special[i] and costs[texts[i]] is not None
    }
    fallback_ids = [byte_ids[byte] for byte in sorted(byte_ids)]
    return Vocabulary(
        pieces, piece_bytes, fallback_ids, model.unk_id(), unknown_cost, is_bpe, prefix
    )


def gap_ranks(merges: list[int]) -> list[int]:
    """Return the rank of the first merge that spans each gap between a piece's characters."""
    ranks = {}
    for merge in merges:
        start, size = divmod(merge % _RANK_UNIT, START_UNIT)
        for gap in range(start, start + size - 1):
            ranks.setdefault(gap, merge // _RANK_UNIT)
    return [ranks[gap] for gap in sorted(ranks)]


def _bpe_merges(piece: str, ranks: dict[str, int]) -> list[int] | None:
    """Return the BPE merges that build a piece from its characters, or ``None`` if the piece is unreachable."""
    boundaries = list(range(len(piece) + 1))
    merges = []
    while len(boundaries) > 2:
        candidates = [
            (ranks[piece[a:b]], a, b)
            for a, b in zip(boundaries, boundaries[2:])
            if piece[a:b] in ranks
        ]
        if not candidates:
            return None
        rank, start, stop = min(candidates)
        merges.append(rank * _RANK_UNIT + start * START_UNIT + stop - start)
        del boundaries[boundaries.index(start) + 1]
    return merges
