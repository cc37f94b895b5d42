"""Build the segmentation lattice for a batch of texts and sample distinct paths through it.

Adding Gumbel noise to the log-probability of every segmentation and keeping the top k samples
them without replacement (Kool et al., 2019). A* search finds these without full enumeration: the
noise is drawn top-down, and a branch's priority is exactly the maximum value in its subtree
(Maddison et al., 2014). One child always inherits its parent's priority, so the search extends
each branch it pops from the queue straight to the end of the text. This rollout (`Lattice.dive`)
is vectorised across all texts, and the alternative branches along it are then queued.
"""

import heapq
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from gaugeworks.llm import arrays
from gaugeworks.llm.vocabulary import Vocabulary

_NO_EDGES = np.empty(0, np.int64)


class Sample(NamedTuple):
    """A segmentation with its log-probability and log inclusion probability."""

    piece_ids: np.ndarray
    log_prob: float
    log_inclusion: float


class Lattice:
    """All segmentations of a batch of texts, with a conditional probability on each edge.

    Nodes are the bytes of the distinct words, and edges are the pieces that start there. Where no
    piece spans a position, the choices on either side are independent; the spans between such
    positions are *segments*.
    """

    def __init__(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        vocabulary: Vocabulary,
        alpha: float,
    ):
        self.offsets = offsets
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = arrays.to_binary_array(data, word_offsets).dictionary_encode()
        dict_bytes, dict_offsets = arrays.flatten_bytes(words.dictionary)
        self._match_pieces(dict_bytes, dict_offsets, vocabulary)

        nodes = np.arange(len(dict_bytes))
        max_end = np.maximum.accumulate(nodes + self.length[self.first_edge[:-1]])
        segment_offsets = np.concatenate(
            [[0], np.flatnonzero(max_end == nodes + 1) + 1]
        )
        self._weigh_edges(alpha * vocabulary.log_probs[self.piece], segment_offsets)

        word_ids = words.indices.to_numpy()
        first_segment = np.searchsorted(segment_offsets, dict_offsets)
        n_segments = np.diff(first_segment)[word_ids]
        self.segment_node = segment_offsets[
            arrays.concat_ranges(first_segment[word_ids], n_segments)
        ]
        shift = np.repeat(word_offsets[:-1] - dict_offsets[word_ids], n_segments)
        self.segment_position = self.segment_node + shift

    def _match_pieces(
        self, dict_bytes: np.ndarray, dict_offsets: np.ndarray, vocabulary: Vocabulary
    ):
        """Traverse the trie from all nodes at once and store each node's edges, longest first."""
        nodes = np.arange(len(dict_bytes))
        remaining_bytes = np.repeat(dict_offsets[1:], np.diff(dict_offsets)) - nodes
        states, degree = np.zeros((2, len(dict_bytes)), np.int64)
        matches = []
        while len(nodes):
            length = len(matches) + 1
            transition_keys = states << 8 | dict_bytes[nodes + (length - 1)]
            states = vocabulary.transitions[transition_keys].astype(np.int64)
            pieces = vocabulary.trie_pieces[states]
            matched = np.flatnonzero(pieces >= 0)
            matches.append((nodes[matched], pieces[matched], length))
            degree[matches[-1][0]] += 1
            active = np.flatnonzero((states > 0) & (remaining_bytes[nodes] > length))
            nodes, states = nodes[active], states[active]
        unmatched_nodes = np.flatnonzero(degree == 0)
        matches.append(
            (unmatched_nodes, vocabulary.byte_pieces[dict_bytes[unmatched_nodes]], 1)
        )
        degree[unmatched_nodes] = 1

        self.first_edge = arrays.lengths_to_offsets(degree)
        self.piece = np.empty(self.first_edge[-1], np.int32)
        self.length = np.empty(self.first_edge[-1], np.int16)
        write_offsets = self.first_edge[1:].copy()
        for nodes, pieces, length in matches:
            write_offsets[nodes] = edges = write_offsets[nodes] - 1
            self.piece[edges], self.length[edges] = pieces, length

    def _weigh_edges(self, scores: np.ndarray, segment_offsets: np.ndarray):
        """Normalise edge scores into probabilities with the backward algorithm on each segment."""
        degree = np.diff(self.first_edge)
        source = np.repeat(np.arange(len(degree)), degree)
        is_boundary = np.zeros(len(degree) + 1, bool)
        is_boundary[segment_offsets] = True
        self.goes_on = ~is_boundary[source + self.length]
        target = np.where(self.goes_on, source + self.length, len(degree))
        backward_scores = np.zeros(len(degree) + 1)
        nodes = segment_offsets[1:] - 1
        while len(nodes):
            edges = arrays.concat_ranges(self.first_edge[nodes], degree[nodes])
            scores[edges] = suffix_scores = (
                scores[edges] + backward_scores[target[edges]]
            )
            backward_scores[nodes] = np.logaddexp.reduceat(
                suffix_scores, arrays.lengths_to_offsets(degree[nodes])[:-1]
            )
            nodes = nodes[~is_boundary[nodes]] - 1
        self.log_prob = scores - backward_scores[source]
        with np.errstate(divide="ignore"):
            self.log_prob_of_others = np.log(-np.expm1(self.log_prob))

        self.cumulative = np.exp(self.log_prob)
        self.cumulative[self.first_edge[1:] - 1] = np.inf
        edges = self.first_edge[:-1]
        while len(edges := edges.compress(self.cumulative[edges] < np.inf) + 1):
            self.cumulative[edges] += self.cumulative[edges - 1]

    def dive(
        self, text_idx: np.ndarray, prefix_lengths: np.ndarray, seeds: np.ndarray
    ) -> list[np.ndarray]:
        """Sample a path of edges from byte offset `prefix_lengths` to the end of each text.

        Each draw depends only on the text's seed and the position, not on the rest of the batch.
        """
        starts = self.offsets[text_idx] + prefix_lengths
        ends = self.offsets[text_idx + 1]
        first_segment = np.searchsorted(self.segment_position, starts, "right") - 1
        counts = np.where(
            starts < ends,
            np.searchsorted(self.segment_position, ends) - first_segment,
            0,
        )
        segments = arrays.concat_ranges(first_segment, counts)
        positions = np.maximum(
            self.segment_position[segments], np.repeat(starts, counts)
        )
        nodes = self.segment_node[segments] + (
            positions - self.segment_position[segments]
        )
        base_seeds = np.repeat(seeds - self.offsets[text_idx], counts)
        edge_by_position = np.full(self.offsets[-1], -1, np.int32)
        while len(nodes):
            draws = (arrays.hash_integers(base_seeds + positions) >> 11).view(
                np.int64
            ) * 2.0**-53
            edges = self.first_edge[nodes]
            pending = np.flatnonzero(draws >= self.cumulative[edges])
            while len(pending):
                edges[pending] = next_edges = edges[pending] + 1
                pending = pending.compress(
                    draws[pending] >= self.cumulative[next_edges]
                )
            edge_by_position[positions] = edges
            active = np.flatnonzero(self.goes_on[edges])
            step = self.length[edges[active]]
            nodes = nodes[active] + step
            positions = positions[active] + step
            base_seeds = base_seeds[active]
        piece_starts = np.flatnonzero(edge_by_position >= 0)
        edges = edge_by_position[piece_starts].astype(np.int64)
        return [
            edges[start:end]
            for start, end in np.searchsorted(piece_starts, [starts, ends]).T.tolist()
        ]

    def sample(self, counts: np.ndarray, seeds: np.ndarray) -> list[list[Sample]]:
        """Sample `counts` distinct segmentations per text (all, if fewer exist), in draw order."""
        searches = [
            _AStarSearch(self, *args) for args in zip(counts.tolist(), seeds.tolist())
        ]
        active = range(len(searches))
        while active := [
            text_idx for text_idx in active if searches[text_idx].wants_more()
        ]:
            branches = [searches[text_idx].take_best_branch() for text_idx in active]
            prefix_lengths = np.array(
                [self.length[branch.edges].sum() for branch in branches]
            )
            rollout_seeds = np.array(
                [searches[text_idx].random.integers(2**62) for text_idx in active]
            )
            rollouts = self.dive(np.array(active), prefix_lengths, rollout_seeds)
            for text_idx, branch, edges in zip(active, branches, rollouts):
                searches[text_idx].complete(branch, edges)
        return [search.samples() for search in searches]


@dataclass(order=True)
class _Branch:
    """The segmentations with prefix `edges`, followed by one of `options` if any are given.

    `cost` is the negative of their maximum perturbed log-probability.
    """

    cost: float
    edges: np.ndarray = field(compare=False)
    options: np.ndarray = field(compare=False)


class _AStarSearch:
    """A* search state for a single text."""

    def __init__(self, lattice: Lattice, n_samples: int, seed: int):
        self.lattice, self.count = lattice, n_samples
        self.random = np.random.default_rng(seed % 2**64)
        self.queue = [_Branch(-self.random.gumbel(), _NO_EDGES, _NO_EDGES)]
        self.found: list[tuple[np.ndarray, float]] = []

    def wants_more(self) -> bool:
        return bool(self.queue) and len(self.found) < self.count

    def _push(
        self, parent: _Branch, gumbel: float, edges: np.ndarray, options: np.ndarray
    ):
        """Queue a branch, with its Gumbel value truncated at its parent's."""
        heapq.heappush(
            self.queue, _Branch(np.logaddexp(parent.cost, -gumbel), edges, options)
        )

    def take_best_branch(self) -> _Branch:
        """Pop the best branch, sample which option attains its maximum, and requeue the rest."""
        branch = heapq.heappop(self.queue)
        if not len(branch.options):
            return branch
        log_probs = self.lattice.log_prob[branch.options]
        best_edge = branch.options[
            np.argmax(log_probs + self.random.gumbel(size=len(log_probs)))
        ]
        if len(branch.options) > 1:
            is_remaining = branch.options != best_edge
            log_mass = self.lattice.log_prob[branch.edges].sum()
            log_mass += np.logaddexp.reduce(log_probs[is_remaining])
            self._push(
                branch,
                log_mass + self.random.gumbel(),
                branch.edges,
                branch.options[is_remaining],
            )
        return _Branch(branch.cost, np.append(branch.edges, best_edge), _NO_EDGES)

    def complete(self, branch: _Branch, suffix_edges: np.ndarray):
        """Record a completed path and queue the alternative branches that can affect the result."""
        lattice = self.lattice
        path = np.concatenate([branch.edges, suffix_edges])
        prefix_log_probs = np.concatenate([[0.0], lattice.log_prob[path]]).cumsum()
        self.found.append((lattice.piece[path], prefix_log_probs[-1]))
        gumbels = (
            prefix_log_probs[len(branch.edges) : -1]
            + lattice.log_prob_of_others[suffix_edges]
        )
        gumbels -= np.log(self.random.standard_exponential(len(suffix_edges)))
        # Queue one branch per remaining sample, plus one to determine the inclusion threshold.
        for _ in range(min(self.count - len(self.found) + 1, len(suffix_edges))):
            step = gumbels.argmax()
            if gumbels[step] == -np.inf:
                break
            node = lattice.first_edge.searchsorted(suffix_edges[step], "right") - 1
            options = np.arange(lattice.first_edge[node], lattice.first_edge[node + 1])
            prefix_edges = path[: len(branch.edges) + step]
            self._push(
                branch,
                gumbels[step],
                prefix_edges,
                options[options != suffix_edges[step]],
            )
            gumbels[step] = -np.inf

    def samples(self) -> list[Sample]:
        """Return the paths, each with its log-probability of exceeding the best unsampled value."""
        threshold = -self.queue[0].cost if self.queue else -np.inf
        return [
            Sample(pieces, log_prob, _gumbel_log_survival(threshold - log_prob))
            for pieces, log_prob in self.found
        ]


def _gumbel_log_survival(threshold: float) -> float:
    """Return the log-probability that a standard Gumbel variable exceeds `threshold`."""
    if threshold > 30:
        return -threshold
    return float(np.log(-np.expm1(-np.exp(min(-threshold, 30)))))
