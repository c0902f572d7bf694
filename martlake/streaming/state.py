"""Per-key state functions for stateful streaming operators.  Kept free of
Spark imports so Python workers load them cheaply."""

from __future__ import annotations

import json

import pandas as pd


def suppress_state(key, batches, state):
    """Per (model, type, feature): alerts not yet final under the watermark
    stay pending; each batch re-decides them in time order from the last
    final emitted time (``anchor``) and emits the decisions, so a late alert
    corrects the ones after it.  Alerts older than the watermark are
    final: the anchor moves past them and they leave the state."""
    if state.hasTimedOut:
        state.remove()
        return
    anchor, pending = None, {}
    if state.exists:
        anchor, raw = state.get
        pending = {int(k): v for k, v in json.loads(raw).items()}
    wm = state.getCurrentWatermarkMs() / 1000.0
    for pdf in batches:
        for r in pdf.itertuples(index=False):
            ts = r.alert_time.timestamp()
            if ts < wm and wm > 0:
                continue
            pending[int(r.alert_id)] = [ts, r.model_name, r.alert_type, r.feature_name, r.severity,
                                        None if pd.isna(r.score) else float(r.score), float(r.cooldown_s)]
    rows, last, new_anchor = [], anchor, anchor
    keep = {}
    for aid, v in sorted(pending.items(), key=lambda kv: (kv[1][0], kv[0])):
        ts, cd = v[0], v[6]
        emit = last is None or ts - last >= cd
        if emit:
            last = ts
        rows.append((aid, pd.Timestamp(ts, unit="s", tz="UTC"), v[1], v[2], v[3], v[4], v[5], emit))
        if ts < wm:
            new_anchor = last
        else:
            keep[aid] = v
    state.update((new_anchor, json.dumps({str(k): v for k, v in keep.items()})))
    state.setTimeoutTimestamp(int(max([v[0] for v in keep.values()] + [wm]) * 1000) + 86_400_000 * 2)
    if rows:
        out = pd.DataFrame(rows, columns=["alert_id", "alert_time", "model_name", "alert_type", "feature_name",
                                          "severity", "score", "emitted"])
        yield out
