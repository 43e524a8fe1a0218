"""A small bidirectional gated recurrent network that labels every byte of a text.

Texts are cut into spans of ``SPAN`` bytes.  One recurrent layer reads each span forwards and one
backwards, and a softmax over both states gives each byte a probability for every label.  The
network is trained by backpropagation through time with Adam, in numpy.
"""

from __future__ import annotations

import numpy as np

SPAN = 64
EMBEDDING = 7  # numbers that stand for a byte; one more is constant
STATE = 8  # numbers in the state of each direction
BLOCK = 2048  # spans read at a time


def spans(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts cut into spans: bytes (position, span), whether each is text, spans per text."""
    counts = np.array([-(-len(t) // SPAN) for t in texts], np.int64)
    padded = b"".join(t.ljust(n * SPAN, b"\0") for t, n in zip(texts, counts.tolist()))
    ends = np.full(counts.sum(), SPAN)
    full = counts > 0
    ends[np.cumsum(counts)[full] - 1] -= (counts * SPAN - [len(t) for t in texts])[full]
    data = np.frombuffer(padded, np.uint8).reshape(-1, SPAN).T
    return data, np.arange(SPAN)[:, None] < ends, counts


def new_weights(labels: int, seed: int = 7) -> dict[str, np.ndarray]:
    """Random weights of a network for ``labels`` labels."""
    shapes = {"bytes": (EMBEDDING + 1, 256), "out": (labels, 2 * STATE + 1)}
    for side in ("ahead", "back"):
        shapes |= {f"{side}_in": (3 * STATE, EMBEDDING + 1), f"{side}_state": (3 * STATE, STATE)}
    rng = np.random.default_rng(seed)
    weights = {k: rng.normal(0, 0.4, s).astype(np.float32) for k, s in shapes.items()}
    weights["bytes"][-1] = 1
    return weights


def _embedded(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The numbers that stand for each byte: (position, number, span)."""
    out, places = np.empty((len(data), len(table), data.shape[1]), table.dtype), data.astype(np.intp)
    for i, row in enumerate(table):
        out[:, i] = row.take(places)
    return out


def _layer(inputs, w_in, w_state, trace=None) -> np.ndarray:
    """The states after each position; ``trace`` collects what backpropagation needs."""
    states = np.empty((len(inputs) + 1, STATE, inputs.shape[2]), np.float32)
    states[0] = 0
    for t, x in enumerate(inputs):
        state = states[t]
        a, u = w_in @ x, w_state @ state
        gates = a[: 2 * STATE]
        gates += u[: 2 * STATE]
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        keep, reset = gates[:STATE], gates[STATE:]
        new = reset * u[2 * STATE :]
        new += a[2 * STATE :]
        np.tanh(new, out=new)
        np.multiply(state - new, keep, out=states[t + 1])
        states[t + 1] += new
        if trace is not None:
            trace.append((gates, new, u[2 * STATE :]))
    return states


def _layer_gradients(inputs, w_in, w_state, states, trace, upstream) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradients of the input, of ``w_in`` and of ``w_state``."""
    d_inputs, d_in, d_state = np.empty_like(inputs), np.zeros_like(w_in), np.zeros_like(w_state)
    carried = np.zeros_like(states[0])
    for t in reversed(range(len(inputs))):
        (gates, new, u), before = trace[t], states[t]
        keep, reset = gates[:STATE], gates[STATE:]
        d = upstream[t] + carried
        d_new = d * (1 - keep) * (1 - new * new)
        d_gates = np.concatenate((d * (before - new), d_new * u)) * 2 * gates * (1 - gates)
        d_a, d_u = np.concatenate((d_gates, d_new)), np.concatenate((d_gates, d_new * reset))
        d_in += d_a @ inputs[t].T
        d_state += d_u @ before.T
        d_inputs[t] = w_in.T @ d_a
        carried = d * keep + w_state.T @ d_u
    return d_inputs, d_in, d_state


def _probabilities(out, ahead, back) -> np.ndarray:
    """Label probabilities (position, label, span) from the states of both directions."""
    logits = out[:, :STATE] @ ahead
    logits += out[:, STATE:-1] @ back
    logits += out[:, -1:]
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def label_positions(weights: dict[str, np.ndarray], data: np.ndarray) -> np.ndarray:
    """The probability of each label at each position of each span."""
    inputs = _embedded(weights["bytes"], data)
    ahead = _layer(inputs, weights["ahead_in"], weights["ahead_state"])[1:]
    back = _layer(inputs[::-1], weights["back_in"], weights["back_state"])[:0:-1]
    return _probabilities(weights["out"], ahead, back)


def pool(weights: dict[str, np.ndarray], texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the mean probability of each label and the number of bytes labelled with it."""
    data, is_text, counts = spans(texts)
    labels = len(weights["out"])
    sums, tags = np.zeros((data.shape[1] + 1, labels)), np.zeros((data.shape[1] + 1, labels), np.int64)
    for i in range(0, data.shape[1], BLOCK):
        part, real = data[:, i : i + BLOCK], is_text[:, None, i : i + BLOCK]
        p = label_positions(weights, part)
        best = (p == p.max(axis=1, keepdims=True)) & real
        p *= real
        sums[i : i + part.shape[1]] = p.sum(axis=0).T
        tags[i : i + part.shape[1]] = best.sum(axis=0).T
    ends = np.cumsum(counts)
    totals = [np.concatenate((np.zeros((1, labels), x.dtype), np.cumsum(x, axis=0))) for x in (sums, tags)]
    summed, tagged = (t[ends] - t[ends - counts] for t in totals)
    lengths = np.array([max(1, len(t)) for t in texts])
    return summed / lengths[:, None], tagged


def train(texts: list[bytes], labels: np.ndarray, n_labels: int, steps: int = 400, batch: int = 256, seed: int = 7):
    """Weights fitted to texts of known label, each byte having the label of its text."""
    data, is_text, counts = spans(texts)
    wanted = np.repeat(labels, counts)
    weights, rng = new_weights(n_labels, seed), np.random.default_rng(seed)
    # Every label is drawn equally often, whatever share of the texts it has.
    chance = 1 / np.bincount(wanted, minlength=n_labels)[wanted]
    chance /= chance.sum()
    means = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in weights.items()}
    for step in range(1, steps + 1):
        chosen = rng.choice(len(wanted), batch, p=chance)
        gradients = _gradients(weights, data[:, chosen], is_text[:, chosen], wanted[chosen])
        rate = 0.02 * (1 - step / (steps + 1))
        for k, g in gradients.items():
            m, v = means[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            weights[k] -= rate * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return weights


def _gradients(weights, data, is_text, wanted) -> dict[str, np.ndarray]:
    inputs = _embedded(weights["bytes"], data)
    trace_a, trace_b = [], []
    ahead = _layer(inputs, weights["ahead_in"], weights["ahead_state"], trace_a)
    back = _layer(inputs[::-1], weights["back_in"], weights["back_state"], trace_b)
    error = _probabilities(weights["out"], ahead[1:], back[:0:-1])
    error[:, wanted, np.arange(len(wanted))] -= 1
    error *= (is_text / is_text.sum()).astype(np.float32)[:, None]
    d_both = weights["out"][:, :-1].T @ error
    d_a, ahead_in, ahead_state = _layer_gradients(
        inputs, weights["ahead_in"], weights["ahead_state"], ahead, trace_a, d_both[:, :STATE]
    )
    d_b, back_in, back_state = _layer_gradients(
        inputs[::-1], weights["back_in"], weights["back_state"], back, trace_b, d_both[::-1, STATE:]
    )
    d_bytes = np.zeros_like(weights["bytes"].T)
    np.add.at(d_bytes, data, (d_a + d_b[::-1]).transpose(0, 2, 1))
    d_bytes[:, -1] = 0
    states = np.concatenate((ahead[1:], back[:0:-1], np.ones_like(ahead[1:, :1])), axis=1)
    d_out = (error @ states.transpose(0, 2, 1)).sum(axis=0)
    return {
        "bytes": d_bytes.T, "out": d_out, "ahead_in": ahead_in, "ahead_state": ahead_state,
        "back_in": back_in, "back_state": back_state,
    }
