"""A small next-word (bigram) model that shows how to implement a custom model."""

import re
from dataclasses import dataclass, field
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from answerloom.backends.model import Model, ModelNotLoadedError

UNKNOWN_TOKEN = "<unk>"
END = "</s>"

_UNKNOWN_ID, _END_ID = 0, 1
_WORD_PATTERN = re.compile("[A-Za-z]+")
_ROUNDING_TOLERANCE = 1e-9


class _SamplingTable(NamedTuple):
    """Flattened next-token candidates for all tokens, used for inverse CDF sampling.

    The candidates of token ``t`` divide the interval from ``t`` to ``t + 1`` in ``upper_bounds`` in proportion
    to their probabilities. ``owner`` maps a token ID to the token whose candidates it uses, or to -1 if there is none.
    """

    words: pa.Array
    owner: np.ndarray
    upper_bounds: np.ndarray
    candidates: np.ndarray


@dataclass(kw_only=True)
class NextWordModel(Model):
    """Continues a prompt from its last word, using a Parquet table of ``token``, ``next_token`` and ``logit``.

    Like any model, it reads its weights from shared storage in each task. Without sampling it decodes greedily,
    breaking ties lexicographically. With sampling, each draw depends only on the row seed and the step index,
    so decoding is vectorized across the batch and results are independent of batching.
    """

    details: ClassVar[str] = "n_tokens int, finish_reason string"
    batch_size: ClassVar[int] = 4096

    weights_path: str
    max_new_tokens: int = 512
    do_sample: bool = True
    temperature: float = 0.7
    top_p: float = 0.9
    _choices: _SamplingTable | None = field(default=None, init=False, repr=False)

    def load(self) -> None:
        weights = pq.read_table(
            self.weights_path,
            columns=["token", "next_token", "logit"],
            use_threads=False,
        )
        token_chunks = [
            chunk.cast(pa.string())
            for name in ("token", "next_token")
            for chunk in weights[name].chunks
        ]
        vocab = pc.unique(
            pa.chunked_array([pa.array([UNKNOWN_TOKEN, END]), *token_chunks])
        )
        weights = weights.append_column("owner", pc.index_in(weights["token"], vocab))
        weights = weights.sort_by(
            [
                ("owner", "ascending"),
                ("logit", "descending"),
                ("next_token", "ascending"),
            ]
        )
        context_ids = weights["owner"].to_numpy()
        mask, cumulative_probs = self._kept_candidates(
            context_ids, weights["logit"].to_numpy()
        )
        context_lookup = np.full(
            len(vocab), _UNKNOWN_ID if _UNKNOWN_ID in context_ids else -1
        )
        context_lookup[context_ids] = context_ids
        candidates = pc.index_in(weights["next_token"], vocab).to_numpy()
        self._choices = _SamplingTable(
            vocab,
            context_lookup,
            context_ids[mask] + cumulative_probs,
            candidates[mask],
        )

    def _kept_candidates(
        self, context_ids: np.ndarray, logits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the greedy or top-p mask and the selected candidates' cumulative probabilities per context token.

        Candidates must be sorted by context ID, then by descending logit.
        """
        best_indices = np.searchsorted(context_ids, context_ids)
        if not self.do_sample:
            mask = best_indices == np.arange(len(context_ids))
            return mask, np.ones(mask.sum())
        mass = np.exp((logits - logits[best_indices]) / self.temperature)
        cdf = _cumulative_probabilities(context_ids, mass)
        mask = (best_indices == np.arange(len(context_ids))) | (
            np.roll(cdf, 1) < self.top_p - _ROUNDING_TOLERANCE
        )
        return mask, _cumulative_probabilities(context_ids[mask], mass[mask])

    def unload(self) -> None:
        self._choices = None

    def generate(self, prompts: list[str]) -> list[tuple[str, int, str]]:
        return self.generate_seeded(
            prompts,
            np.random.default_rng().integers(1 << 32, size=len(prompts)).tolist(),
        )

    def generate_seeded(
        self, prompts: list[str], seeds: list[int]
    ) -> list[tuple[str, int, str]]:
        if self._choices is None:
            raise ModelNotLoadedError(
                f"the weights at {self.weights_path} have not been loaded"
            )
        vocab = self._choices.words
        start_ids = pc.index_in(
            pa.array(map(_extract_last_word, prompts), pa.string()), vocab
        ).fill_null(_UNKNOWN_ID)
        output_ids = self._walk(start_ids.to_numpy(), np.array(seeds, np.uint64))
        lengths = (output_ids >= 0).sum(axis=1)
        sequences = pa.ListArray.from_arrays(
            np.append(0, lengths.cumsum()), vocab.take(output_ids[output_ids >= 0])
        )
        return [
            (text, length, "length" if length == self.max_new_tokens else "stop")
            for text, length in zip(
                pc.binary_join(sequences, " ").to_pylist(), lengths.tolist()
            )
        ]

    def _walk(self, token_ids: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Return the generated token IDs for each prompt, padded with -1."""
        _, context_lookup, upper_bounds, candidates = self._choices
        output_ids = np.full((len(token_ids), self.max_new_tokens), -1, np.int32)
        active_rows = np.arange(len(token_ids))
        for step in range(self.max_new_tokens):
            has_candidates = context_lookup[token_ids] >= 0
            active_rows = active_rows[has_candidates]
            context_ids = context_lookup[token_ids[has_candidates]]
            if not len(active_rows):
                break
            sample_points = (
                context_ids + _draw_uniform(seeds[active_rows], step)
                if self.do_sample
                else context_ids
            )
            token_ids = candidates[
                np.searchsorted(upper_bounds, sample_points, side="right")
            ]
            active_rows = active_rows[token_ids != _END_ID]
            token_ids = token_ids[token_ids != _END_ID]
            output_ids[active_rows, step] = token_ids
        return output_ids


def _extract_last_word(prompt: str) -> str:
    match = _WORD_PATTERN.search(prompt[::-1])
    return match[0][::-1].lower() if match else UNKNOWN_TOKEN


def _cumulative_probabilities(group_ids: np.ndarray, mass: np.ndarray) -> np.ndarray:
    """Return the normalized cumulative sum of ``mass`` per group in sorted ``group_ids``, each ending at exactly 1."""
    prefix_sums = np.append(0.0, mass.cumsum())
    offsets = prefix_sums[np.searchsorted(group_ids, group_ids)]
    return (prefix_sums[1:] - offsets) / (
        prefix_sums[np.searchsorted(group_ids, group_ids, side="right")] - offsets
    )


def _draw_uniform(seeds: np.ndarray, step: int) -> np.ndarray:
    """Return the uniform [0, 1) sample at ``step`` of each seed's SplitMix64 stream (Steele, Lea and Flood, 2014)."""
    bits = seeds + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((bits ^ (bits >> np.uint64(31))) >> np.uint64(36)) / float(1 << 28)
