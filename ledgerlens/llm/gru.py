"""A gated recurrent network that predicts the next unit of a sequence through a class-factored softmax.

Unit ``u`` is member ``u % size`` of class ``u // size``. Its probability is that of its class times that
of the member within the class, so a prediction costs two small softmaxes instead of one large one.
"""

import numpy as np

from ledgerlens.llm.adam import Adam, Weights
from ledgerlens.llm.arrays import lengths_to_offsets

# States lie within ±1, so bounded output weights bound the logits, and their exponentials cannot overflow.
_MAX_LOGIT, _MAX_BIAS = 60.0, 20.0
_UNITS_PER_STEP = 8192
_MIN_UPDATES = 100


def init_weights(unit_counts: np.ndarray, hidden: int, seed: int) -> Weights:
    """A network that starts as the unigram model of ``unit_counts``, which has a row per class."""
    random = np.random.default_rng(seed)
    counts = np.maximum(unit_counts, 1e-6)
    classes, size = counts.shape
    weights = {
        "input": random.normal(0, 0.1, (3, classes * size, hidden)),
        "recurrent": random.normal(0, 0.3 / hidden**0.5, (3, hidden, hidden)),
        "class": random.normal(0, 0.01, (hidden, classes)),
        "class_bias": np.log(counts.sum(1) / counts.sum()),
        "member": random.normal(0, 0.01, (classes, hidden, size)),
        "member_bias": np.log(counts / counts.sum(1, keepdims=True)),
    }
    # Update gates range from nearly shut to half open, for memories of many lengths.
    weights["input"][0] += np.linspace(-2, 0.5, hidden)
    return {name: values.astype(np.float32) for name, values in weights.items()}


class _WindowForwardPass:
    """The forward pass over ``inputs``, which has a row per time step and a column per sequence.

    Where ``carries`` is 0, a new text begins and the state before it is forgotten.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        state: np.ndarray,
        carries: np.ndarray | None = None,
    ):
        self.weights = weights
        self.inputs = inputs
        self.carries = carries
        _, units, hidden = weights["input"].shape
        rows = inputs[:, None, :] + np.arange(3)[:, None] * units
        self.gates = weights["input"].reshape(-1, hidden).take(rows, axis=0)
        self.states = np.empty((len(inputs), *state.shape), state.dtype)
        self.earlier, self.recalled = [], []
        for step, gates in enumerate(self.gates):
            if carries is not None:
                state = state * carries[step]
            recalled = state @ weights["recurrent"]
            switches, (update, reset, candidate) = gates[:2], gates
            switches += recalled[:2]
            np.tanh(switches, out=switches)
            switches *= 0.5
            switches += 0.5
            candidate += reset * recalled[2]
            np.tanh(candidate, out=candidate)
            self.earlier.append(state)
            self.recalled.append(recalled[2])
            state = np.add(state, update * (candidate - state), out=self.states[step])

    def gradients(self, state_gradients: np.ndarray) -> Weights:
        """Propagate gradients back through time, as far as the start of the window."""
        _, units, hidden = self.weights["input"].shape
        backwards = np.ascontiguousarray(self.weights["recurrent"].transpose(0, 2, 1))
        of_gates = np.empty((3, *self.states.shape), self.states.dtype)
        of_recurrent, later = np.zeros_like(backwards), 0
        for step in reversed(range(len(self.inputs))):
            (update, reset, candidate), earlier = self.gates[step], self.earlier[step]
            of_state = state_gradients[step] + later
            of_candidate = of_state * update
            np.multiply(
                of_candidate * (2 - 2 * update),
                candidate - earlier,
                out=of_gates[0, step],
            )
            of_sum = np.multiply(
                of_candidate, 1 - candidate * candidate, out=of_gates[2, step]
            )
            of_recalled = of_sum * reset
            np.multiply(
                of_recalled * (2 - 2 * reset),
                self.recalled[step],
                out=of_gates[1, step],
            )
            later = of_state - of_candidate
            for gate, gradient in enumerate(
                (of_gates[0, step], of_gates[1, step], of_recalled)
            ):
                of_recurrent[gate] += earlier.T @ gradient
                later += gradient @ backwards[gate]
            later *= self.carries[step]
        cells = (
            self.inputs.reshape(-1, 1).astype(np.int64) * hidden + np.arange(hidden)
        ).ravel()
        of_input = [
            np.bincount(cells, gate.ravel(), units * hidden) for gate in of_gates
        ]
        return {
            "input": np.array(of_input, backwards.dtype).reshape(3, units, hidden),
            "recurrent": of_recurrent,
        }


def _softmax(logits: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log probability of each row's ``chosen`` column, and the row sums; ``logits`` become exponentials."""
    picked = logits[np.arange(len(chosen)), chosen]
    sums = np.exp(logits, out=logits) @ np.ones(logits.shape[1], logits.dtype)
    return picked - np.log(sums), sums


class _OutputLayer:
    """The output layer for rows of states. They are sorted by the target's class, which has its own matrix."""

    def __init__(self, weights: Weights, states: np.ndarray, targets: np.ndarray):
        count, size = weights["member_bias"].shape
        self.weights = weights
        self.order = np.argsort(targets, kind="stable")
        self.states = states.take(self.order, axis=0)
        self.classes, self.members = np.divmod(targets[self.order], size)
        bounds = lengths_to_offsets(np.bincount(self.classes, minlength=count)).tolist()
        self.groups = [
            (group, slice(*bounds[group : group + 2]))
            for group in np.flatnonzero(np.diff(bounds))
        ]

        self.class_odds = self.states @ weights["class"]
        self.class_odds += weights["class_bias"]
        self.member_odds = np.empty((len(targets), size), states.dtype)
        for group, rows in self.groups:
            np.matmul(
                self.states[rows], weights["member"][group], out=self.member_odds[rows]
            )
        self.member_odds += weights["member_bias"].take(self.classes, axis=0)
        of_class, self.class_sums = _softmax(self.class_odds, self.classes)
        of_member, self.member_sums = _softmax(self.member_odds, self.members)
        self.log_probabilities = np.empty(len(targets))
        self.log_probabilities[self.order] = of_class + of_member

    def gradients(self) -> tuple[Weights, np.ndarray]:
        """Of the summed negative log probability: by the output weights, and by the states."""
        of_class = self.class_odds
        of_member = self.member_odds
        every = np.arange(len(self.order))
        of_class /= self.class_sums[:, None]
        of_member /= self.member_sums[:, None]
        of_class[every, self.classes] -= 1
        of_member[every, self.members] -= 1
        ones = np.ones(len(every), of_class.dtype)
        gradients = {
            "class": self.states.T @ of_class,
            "class_bias": ones @ of_class,
            "member": np.zeros_like(self.weights["member"]),
            "member_bias": np.zeros_like(self.weights["member_bias"]),
        }
        of_states = of_class @ self.weights["class"].T
        for group, rows in self.groups:
            gradients["member"][group] = self.states[rows].T @ of_member[rows]
            gradients["member_bias"][group] = ones[rows] @ of_member[rows]
            of_states[rows] += of_member[rows] @ self.weights["member"][group].T
        unsorted = np.empty_like(every)
        unsorted[self.order] = every
        return gradients, of_states.take(unsorted, axis=0)


def window_gradients(
    weights: Weights,
    inputs: np.ndarray,
    targets: np.ndarray,
    state: np.ndarray,
    end: int,
) -> tuple[Weights, np.ndarray]:
    """The gradients of one window's negative log-likelihood, and the state that it hands to the next."""
    window = _WindowForwardPass(
        weights, inputs, state, (inputs != end).astype(state.dtype)[..., None]
    )
    prediction = _OutputLayer(
        weights, window.states.reshape(targets.size, -1), targets.ravel()
    )
    gradients, of_states = prediction.gradients()
    return (
        gradients | window.gradients(of_states.reshape(window.states.shape)),
        window.states[-1],
    )


def train(
    optimiser: Adam, units: np.ndarray, end: int, window: int, rate: float
) -> None:
    """One pass of truncated backpropagation over texts that lie end to end, each closed by the unit ``end``.

    The units are cut into lanes that advance together. States cross the windows of a lane; gradients do not.
    """
    weights = optimiser.weights
    hidden = optimiser.weights["recurrent"].shape[1]
    lanes = min(
        max(len(units) // (window * _MIN_UPDATES), 16),
        max(_UNITS_PER_STEP // window, 1),
        len(units),
    )
    # The last lane is filled up with the first few units.
    stream = np.resize(units, -(-len(units) // lanes) * lanes)
    inputs, targets = (
        values.reshape(lanes, -1).T.copy()
        for values in (np.insert(stream[:-1], 0, end), stream)
    )
    state = np.zeros((lanes, hidden), np.float32)
    for start in range(0, len(inputs), window):
        steps = slice(start, start + window)
        gradients, state = window_gradients(
            weights, inputs[steps], targets[steps], state, end
        )
        optimiser.step(gradients, rate)
        for layer in ("class", "member"):
            np.clip(
                weights[layer],
                -_MAX_LOGIT / hidden,
                _MAX_LOGIT / hidden,
                out=weights[layer],
            )
            np.clip(
                weights[f"{layer}_bias"],
                -_MAX_BIAS,
                _MAX_BIAS,
                out=weights[f"{layer}_bias"],
            )


def log_likelihoods(
    weights: Weights, units: np.ndarray, bounds: np.ndarray, end: int
) -> np.ndarray:
    """The natural log probability of each text ``units[bounds[i]:bounds[i + 1]]``, which ``end`` closes.

    All texts advance together, a window at a time, and each carries its state on to its very end.
    """
    order = np.argsort(-np.diff(bounds))
    starts = bounds[order]
    lengths = np.diff(bounds)[order]
    inputs = np.insert(units[:-1], 0, end)
    totals = np.zeros(len(order))
    state = np.zeros(
        (len(order), weights["recurrent"].shape[1]), weights["recurrent"].dtype
    )
    done = 0
    while unfinished := np.count_nonzero(lengths > done):
        steps = np.arange(
            done, min(done + max(_UNITS_PER_STEP // unfinished, 1), lengths[0])
        )[:, None]
        inside = steps < lengths[:unfinished]
        places = np.where(inside, starts[:unfinished] + steps, 0)
        states = _WindowForwardPass(weights, inputs[places], state[:unfinished]).states
        prediction = _OutputLayer(
            weights, states.reshape(places.size, -1), units[places].ravel()
        )
        totals[order[:unfinished]] += (
            prediction.log_probabilities.reshape(places.shape) * inside
        ).sum(0)
        state, done = states[-1], done + len(steps)
    return totals
