"""Settling predictions from keyed state, whatever the batches; all bars and predictions are made up for the test."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd

from candlewick.streaming import signals

HOUR = 3_600_000_000
COLUMNS = ["at", "ingest_seq", "close", "prediction_id", "model_version", "signal"]


class State:
    """As much of a group's state as the function uses."""

    def __init__(self):
        self.held, self.watermark, self.wake = None, 0, None

    exists = property(lambda self: self.held is not None)
    get = property(lambda self: self.held)

    def update(self, held):
        self.held = held

    def getCurrentWatermarkMs(self):
        return self.watermark

    def setTimeoutTimestamp(self, at):
        assert at > self.watermark
        self.wake = at


def run(batches, gap_hours):
    state, out = State(), []
    for k, batch in enumerate([*batches, [], []]):
        state.watermark = (gap_hours * (k + 1) * HOUR if k < len(batches) else 10**6 * HOUR) // 1000
        frame = pd.DataFrame(batch, columns=COLUMNS)
        out += [tuple(r) for part in signals.settle(("A/B", "1h"), iter([frame]), state) for r in part.itertuples(index=False)]
    return sorted(out), state


def test_results_do_not_depend_on_batches_and_state_is_forgotten():
    rng = np.random.default_rng(8)
    closes = 100 + rng.normal(size=300).cumsum() * 0.6
    events = [(h * HOUR, h, None if h % 17 == 0 else closes[h], None, None, None) for h in range(300) if h % 23]
    events += [(h * HOUR, 1000 + h, closes[h] * 1.02, None, None, None) for h in range(0, 300, 31)]  # corrections
    asked = [(h * HOUR, None, None, h, "v1", h % 2) for h in range(0, 300, 3)]
    last = {}
    for at, seq, close, *_ in events:
        last[at] = max(last.get(at, (-1, None)), (seq, close), key=lambda v: v[0])
    clean = {at: close for at, (_, close) in last.items() if close is not None}
    expected = []
    for at, _, _, _, version, signal in asked:
        after = min((t for t in clean if t > at), default=None)
        if at in clean and after is not None:
            expected.append(("A/B", version, pd.Timestamp(at, unit="us"), int(clean[after] / clean[at] - 1 > 0.005), signal))
    every = sorted([*events, *asked, asked[5]], key=lambda e: e[0])  # one prediction comes twice
    for size in (7, 60, 1000):
        found, state = run([list(b) for b in itertools.batched(every, size)], gap_hours=size // 3)
        assert found == sorted(expected)
        assert len(state.held[0]) < 100
