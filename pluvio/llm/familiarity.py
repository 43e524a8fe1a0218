"""How usual the letters of a text are for a language, by pairs of neighbouring bytes.

A classifier has to choose one of its languages, also for a text in none of them.  Here each
language is judged alone, so that it makes no difference how many there are.
"""

from __future__ import annotations

import numpy as np

FOLDS = 4
MARGIN = 3.0  # how much stranger than nearly all held-out texts a text must be
IS_LETTER = np.array([chr(i).isalpha() or i > 127 for i in range(256)])


def letter_pairs(text: bytes) -> np.ndarray:
    """Neighbouring bytes with a letter among them, as numbers; case and other characters don't count."""
    data = np.frombuffer(text.lower(), np.uint8)
    data = np.where(IS_LETTER[data], data, 32).astype(np.int64)
    pairs = data[:-1] * 256 + data[1:]
    return pairs[pairs != 32 * 257]


def surprises(texts: list[np.ndarray]) -> np.ndarray:
    """For each pair, the negative logarithm of the second byte's chance after the first."""
    counts = np.bincount(np.concatenate([np.zeros(0, np.int64), *texts]), minlength=1 << 16).reshape(256, 256) + 0.02
    return -np.log(counts / counts.sum(axis=1, keepdims=True)).ravel().astype(np.float32)


def learn(texts: list[bytes]) -> tuple[np.ndarray, float, float, float, float]:
    """What ``is_familiar`` needs: surprises, their mean, variance between texts and within, and the limit.

    Every text is scored by surprises learnt from the other folds.
    """
    pairs = [p for p in map(letter_pairs, texts) if len(p)]
    table = surprises(pairs)
    if len(pairs) < 2 * FOLDS:
        return table, 0.0, 0.0, 0.0, np.inf
    scored = []
    for fold in range(FOLDS):
        others = surprises([p for i, p in enumerate(pairs) if i % FOLDS != fold])
        scored += [others[p] for p in pairs[fold::FOLDS]]
    means, sizes = np.array([s.mean() for s in scored]), np.array([len(s) for s in scored])
    usual, high = np.quantile(means, (0.5, 0.84))
    within = float(np.concatenate(scored).var())
    strangeness = (means - usual) / np.sqrt((high - usual) ** 2 + within / sizes)
    return table, float(usual), float((high - usual) ** 2), within, MARGIN * max(1.0, float(np.quantile(strangeness, 0.98)))


def is_familiar(text: bytes, learnt: tuple[np.ndarray, float, float, float, float]) -> bool:
    """Whether the text is about as usual as held-out texts of the language; short texts may vary more."""
    table, usual, between, within, limit = learnt
    pairs = letter_pairs(text)
    if not len(pairs) or limit == np.inf:
        return True
    return bool(table[pairs].mean() - usual <= limit * np.sqrt(between + within / len(pairs)))
