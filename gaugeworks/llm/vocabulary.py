"""Load a SentencePiece vocabulary into arrays for vectorised text matching on executors."""

import os
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import sentencepiece

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's whitespace marker, and the text that an unknown piece decodes to.
_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "


@dataclass(frozen=True)
class Vocabulary:
    """Piece bytes and log-probabilities indexed by id, plus a byte-level trie of normal pieces.

    Trie state 0 is the root. The incoming arc of state s is `trie_arcs[s - 1]`, encoded as
    256 * parent + byte. `trie_pieces[s]` is the id of the piece that ends at s, or -1 if none does.
    """

    surfaces: list[bytes]
    log_probs: np.ndarray
    byte_pieces: np.ndarray
    unknown_piece: int
    opens_with_space: bool
    trie_arcs: np.ndarray
    trie_pieces: np.ndarray

    @cached_property
    def transitions(self) -> np.ndarray:
        """Lookup table from arc to next state (0 if none). Built on executors, as it is large."""
        n_states = len(self.trie_pieces)
        table = np.zeros(256 * n_states, np.min_scalar_type(n_states))
        table[self.trie_arcs] = np.arange(1, n_states)
        return table


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model, defaulting to `DEFAULT_MODEL` under `$TOKENIZER_DIR`.

    The model must have byte fallback, and no piece may span a word boundary. Unigram model scores
    are used directly as log-probabilities. BPE model scores are only ranks, so probabilities are
    derived from them using Zipf's law.
    """
    if model_path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Name a SentencePiece model, or set TOKENIZER_DIR to its folder."
            )
        model_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    surfaces, normal_ids, byte_pieces = [], [], {}
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            surfaces.append(bytes([int(piece.strip("<>"), 16)]))
            byte_pieces[surfaces[-1][0]] = piece_id
        elif model.is_unknown(piece_id):
            surfaces.append(_UNKNOWN_TEXT.encode())
        elif model.is_control(piece_id) or model.is_unused(piece_id):
            surfaces.append(b"")
        else:
            surfaces.append(piece.replace(_SPACE_MARK, " ").encode())
            normal_ids.append(piece_id)
    if len(byte_pieces) < 256:
        raise ValueError(
            f"{model_path} has no byte fallback, so it cannot encode every text."
        )
    if any(b" " in surfaces[piece_id].lstrip(b" ") for piece_id in normal_ids):
        raise ValueError(f"{model_path} has pieces that span several words.")

    log_probs = np.array(
        [model.get_score(piece_id) for piece_id in range(len(surfaces))]
    )
    if (log_probs % 1 == 0).all():
        zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
        log_probs[normal_ids] = np.log(zipf_weights / zipf_weights.sum())
    fallback_ids = np.array([byte_pieces[byte] for byte in range(256)], np.int32)
    log_probs[fallback_ids] = log_probs[normal_ids].min()
    adds_prefix_space = model.normalize("a").startswith(_SPACE_MARK)
    trie = _build_trie({piece_id: surfaces[piece_id] for piece_id in normal_ids})
    return Vocabulary(
        surfaces, log_probs, fallback_ids, model.unk_id(), adds_prefix_space, *trie
    )


def _build_trie(surfaces: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    state_by_arc, piece_by_state = {}, {}
    for piece_id, surface in surfaces.items():
        state = 0
        for byte in surface:
            state = state_by_arc.setdefault(256 * state + byte, len(state_by_arc) + 1)
        piece_by_state[state] = piece_id
    piece_ids = [
        piece_by_state.get(state, -1) for state in range(len(state_by_arc) + 1)
    ]
    return np.array(list(state_by_arc), np.int64), np.array(piece_ids, np.int32)
