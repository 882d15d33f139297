"""A small sequential model of the detection rules, written line by line.

The Spark jobs split sessions and runs into chunks; this model walks each
session in order, one line at a time, so the two can be compared on small
inputs.
"""

from __future__ import annotations

import re
import statistics
from dataclasses import dataclass

INT = re.compile(r"^[+-]?[0-9]+$")
NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


@dataclass
class Settings:
    marker: str | None = None
    header: int = 0
    B: int = 90
    W: int = 10
    T: float = 2.0
    M: float = 1.0


def parse(tokens):
    if len(tokens) < 6:
        return None
    t = tokens[:6]
    kinds = [INT, INT, INT, NUM, INT, NUM]
    if not all(k.match(x) for k, x in zip(kinds, t)):
        return None
    return (int(t[0]), int(t[1]), int(t[2]), float(t[3]), int(t[4]), float(t[5]))


def ingest_session(lines, st: Settings, stop_at_exit=False):
    """lines: [(seq, text, arrival)] sorted by seq, distinct. Returns events, rejects."""
    events, rejects = [], []
    run_id, pos, n = 0, 0, 0
    gate = st.marker is None
    started = False
    for seq, text, arrival in lines:
        pos += 1
        if stop_at_exit and text.rstrip() == "exit":
            break
        toks = text.split()
        if "###" in text:
            run_id += 1
            n = 0
            started = False
            if st.marker is not None and pos > st.header:
                gate = st.marker in text and not gate
            continue
        if not started:
            if not gate:
                if st.marker in text and pos > st.header:
                    gate = True
                continue
            if pos <= st.header or len(toks) < 6:
                continue
            started = True
        if not toks:
            continue
        f = parse(toks)
        if f is None:
            rejects.append((seq, run_id, "short" if len(toks) < 6 else "bad_value"))
            continue
        n += 1
        events.append(dict(run_id=run_id, n=n, seq=seq, arrival=arrival, event=f[0], arduino_time=f[1],
                           adc=f[2], sipm=f[3], dead_time=f[4], temp=f[5], live_ms=f[1] - f[4]))
    return events, rejects


def detect_run(evs, st: Settings):
    """evs: events of one run ordered by n. Returns rates, blocks, hits, kept."""
    B, W, T, M = st.B, st.W, st.T, st.M
    N = len(evs)
    win = [None] * N
    for i in range(N):
        if i + 1 >= W:
            w = sorted(evs[i - W + 1: i + 1], key=lambda e: (e["arduino_time"], e["n"]))
            span = w[-1]["live_ms"] - w[0]["live_ms"]
            win[i] = None if span == 0 else W / (span / 1000.0)
    medians = {}
    for b in range(N // B):
        vals = []
        for i in range(b * B, (b + 1) * B):
            v = 0.0 if i + 1 < W else win[i]
            if v is not None:
                vals.append(v)
        medians[b] = statistics.median(vals) if vals else None
    L = (B - 1) // 2
    hits = []
    for i in range(N):
        n = i + 1
        if n < B + W - 1 or T == 0:
            continue
        b = medians.get((n - 1) // B - 1)
        c = win[n - L - 1] if n > L else None
        if b is None or c is None:
            continue
        if c > b * T:
            hits.append((n, "HIGH", c, b))
        elif c < b / T:
            hits.append((n, "LOW", c, b))
    kept, last = [], None
    for h in hits:
        if last is None or h[0] >= last + W:
            kept.append(h)
            last = h[0]
    return win, medians, hits, kept
