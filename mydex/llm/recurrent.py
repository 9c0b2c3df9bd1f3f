"""A small gated recurrent network over word classes, in numpy.

Many texts advance together, one word at a time, longest first, so that the
texts still running are always the first rows.  A text's state is carried from
its first word to its last, however long it is.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 16
WINDOW = 24                  # words that an error is traced back over
RATE = 0.01
TOGETHER = 4096              # states whose classes are scored at a time, at least
LARGEST = 60.0               # logarithm of odds that single precision can still add up


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place, by the hyperbolic tangent, which can't overflow."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


class ClassNetwork:
    """Predicts the class of each next word from the words before it.

    ``flat`` holds all weights in one array, so networks can be averaged.
    """

    def __init__(self, words: int, classes: int, flat: np.ndarray | None = None):
        shapes = {"enter": (words, 3 * HIDDEN), "recur": (HIDDEN, 3 * HIDDEN), "leave": (HIDDEN, classes), "bias": (classes,)}
        sizes = [int(np.prod(s)) for s in shapes.values()]
        if flat is None:
            flat = np.random.default_rng(0).normal(0, 0.1, sum(sizes)).astype(np.float32)
            flat[-classes:] = 0
        self.flat, self.parts, at = flat.copy(), {}, 0
        for (name, shape), size in zip(shapes.items(), sizes):
            self.parts[name] = (at, at + size, shape)
            at += size
        self.first, self.second, self.steps = np.zeros_like(self.flat), np.zeros_like(self.flat), 0

    def weights(self, name: str, of: np.ndarray | None = None) -> np.ndarray:
        low, high, shape = self.parts[name]
        return (self.flat if of is None else of)[low:high].reshape(shape)

    def step(self, entered: np.ndarray, state: np.ndarray, recur: np.ndarray):
        """The state after one more word of each text, and what its gradient needs."""
        recurred = state @ recur
        gates = _sigmoid(entered[:, :2 * HIDDEN] + recurred[:, :2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = reset * recurred[:, 2 * HIDDEN:]
        new += entered[:, 2 * HIDDEN:]
        np.tanh(new, out=new)
        return new + keep * (state - new), (recurred, keep, reset, new)

    def class_odds(self, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The odds of every class, as natural logarithms and as they are.

        A state lies between -1 and 1, so the weights bound the odds; only
        where they could overflow is the largest of each row taken off.
        """
        leave, bias = self.weights("leave"), self.weights("bias")
        odds = state @ leave
        odds += bias
        if (np.abs(leave).sum(axis=0) + np.abs(bias)).max() > LARGEST:
            odds -= odds.max(axis=1, keepdims=True)
        return odds, np.exp(odds)

    def score(self, words: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """The natural log-probability of the classes of each text ``words[bounds[i]:bounds[i + 1]]``."""
        length = np.diff(bounds)
        order = np.argsort(-length, kind="stable")
        start, length = bounds[:-1][order], length[order]
        total = np.zeros(len(order))
        state = np.zeros((len(order), HIDDEN), np.float32)
        running = np.searchsorted(-length, -np.arange(1, (length.max() if len(length) else 0) + 1), side="right")
        enter, recur, ones = self.weights("enter"), self.weights("recur"), np.ones(self.parts["bias"][2], np.float32)
        states, words_met, waiting = [], [], 0
        for at, alive in enumerate(running.tolist()):
            now, state = words[start[:alive] + at], state[:alive]
            states.append(state)
            words_met.append(now)
            waiting += alive
            if waiting >= TOGETHER or at == len(running) - 1:
                odds, chance = self.class_odds(np.concatenate(states))
                met = odds[np.arange(waiting), classes[np.concatenate(words_met)]] - np.log(chance @ ones)
                low = 0
                for some in states:
                    total[:len(some)] += met[low:low + len(some)]
                    low += len(some)
                states, words_met, waiting = [], [], 0
            state = self.step(enter[now], state, recur)[0]
        out = np.zeros(len(order))
        out[order] = total
        return out

    def learn(self, words: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> None:
        """One pass over some texts with errors traced back over windows of WINDOW words."""
        length = np.diff(bounds)
        order = np.argsort(-length, kind="stable")
        start, length = bounds[:-1][order], length[order]
        state = np.zeros((len(order), HIDDEN), np.float32)
        for low in range(0, int(length.max()) if len(length) else 0, WINDOW):
            state = self._learn_window(words, start, length, low, state[:int((length > low).sum())], classes)

    def _learn_window(self, words, start, length, low, state, classes) -> np.ndarray:
        gradient = np.zeros_like(self.flat)
        enter, recur, leave = self.weights("enter"), self.weights("recur"), self.weights("leave")
        end, tape, states, met = state.copy(), [], [], []
        running = np.searchsorted(-length, -np.arange(low + 1, min(low + WINDOW, int(length[0])) + 1), side="right")
        for at, alive in enumerate(running.tolist(), low):
            now, state = words[start[:alive] + at], state[:alive]
            states.append(state)
            met.append(now)
            state, kept = self.step(enter[now], state, recur)
            tape.append(kept)
            end[:alive] = state
        now, before = np.concatenate(met), np.concatenate(states)
        tokens, bounds = len(now), np.append(0, np.cumsum(running)).tolist()
        chance = self.class_odds(before)[1]
        chance /= (chance @ np.ones(len(leave.T), np.float32))[:, None]
        chance[np.arange(tokens), classes[now]] -= 1
        self.weights("leave", gradient)[...] = before.T @ chance
        self.weights("bias", gradient)[...] = chance.sum(axis=0)
        missed = chance @ leave.T
        # How an error of a state passes to its two gates and its new part, for all words at once.
        recurred, keep, reset, new = (np.concatenate(x) for x in zip(*tape))
        factors = np.empty((tokens, 3, HIDDEN), np.float32)
        factors[:, 0] = (before - new) * keep * (1 - keep)
        factors[:, 2] = (1 - keep) * (1 - new ** 2)
        factors[:, 1] = factors[:, 2] * recurred[:, 2 * HIDDEN:] * reset * (1 - reset)
        factors[:, 2] *= reset
        inner = np.empty((tokens, 3 * HIDDEN), np.float32)
        errors, back = np.zeros((tokens, HIDDEN), np.float32), np.zeros((0, HIDDEN), np.float32)
        for low, high in zip(bounds[-2::-1], bounds[:0:-1]):
            error = errors[low:high]
            error[:len(back)] = back
            np.multiply(factors[low:high], error[:, None], out=inner[low:high].reshape(-1, 3, HIDDEN))
            back = inner[low:high] @ recur.T
            back += error * keep[low:high]
            back += missed[low:high]
        self.weights("recur", gradient)[...] = before.T @ inner
        gates = inner                                     # the new part's own weights are not reset
        gates[:, 2 * HIDDEN:] = errors * (1 - keep) * (1 - new ** 2)
        order = np.argsort(now, kind="stable")
        first = np.flatnonzero(np.diff(now[order], prepend=-1))
        self.weights("enter", gradient)[now[order][first]] = np.add.reduceat(gates[order], first, axis=0)
        gradient /= tokens
        self._update(gradient, min(1.0, tokens / (32 * WINDOW)))
        return end

    def _update(self, gradient: np.ndarray, weight: float) -> None:
        """An Adam step, smaller where few words were seen."""
        self.steps += 1
        change = gradient - self.first
        change *= 0.1
        self.first += change
        np.square(gradient, out=change)
        change -= self.second
        change *= 0.01
        self.second += change
        # The corrections for the first steps are numbers, so they join the other factors.
        correction = (1 - 0.99 ** self.steps) ** 0.5
        np.sqrt(self.second, out=change)
        change += 1e-6 * correction
        np.divide(self.first, change, out=change)
        change *= RATE * weight * correction / (1 - 0.9 ** self.steps)
        self.flat -= change
