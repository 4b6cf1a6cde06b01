"""Token-by-token reference implementation of decoding for the next-word model."""

import math
from collections import defaultdict


def candidates_by_token(weights) -> dict[str, list[tuple[str, float]]]:
    candidates = defaultdict(list)
    for token, next_token, logit in sorted(weights, key=lambda row: (-row[2], row[1])):
        candidates[token].append((next_token, logit))
    return dict(candidates)


def greedy_tokens(candidates: dict, token: str, max_tokens: int) -> list[str]:
    generated = []
    while len(generated) < max_tokens and (
        ranked_candidates := candidates.get(token) or candidates.get("<unk>")
    ):
        token = ranked_candidates[0][0]
        if token == "</s>":
            break
        generated.append(token)
    return generated


def nucleus_probabilities(
    candidates: dict, token: str, temperature: float = 0.7, top_p: float = 0.9
) -> dict[str, float]:
    weights = {
        next_token: math.exp(logit / temperature)
        for next_token, logit in candidates.get(token) or candidates["<unk>"]
    }
    nucleus = {}
    for next_token, weight in weights.items():
        if sum(nucleus.values()) < top_p * sum(weights.values()):
            nucleus[next_token] = weight
    return {
        next_token: weight / sum(nucleus.values())
        for next_token, weight in nucleus.items()
    }
