"""Plain-Python versions of the capture fold, used to check the Spark plans."""

from __future__ import annotations

SENTINELS = {"page", "size", "totalelements", "totalpages"}


def fold_capture(rows):
    """rows: (ord, level, name, field_type, description) of one capture, named rows only,
    any order, copies allowed. Returns (content_mode, emitted, duplicates) where emitted
    is a list of (p, name, field_type, description, level) and duplicates (ord, name, p)."""
    rows = sorted(set(rows), key=lambda r: r[0])
    ci = next((i for i, r in enumerate(rows) if r[2].lower() == "content"), None)
    if ci is not None:
        sel = []
        for r in rows[ci:]:
            if r[2].lower() in SENTINELS:
                break
            is_content = r[2].lower() == "content"
            level = r[1] - 1 if (not is_content and r[1] > 0) else r[1]
            sel.append((r, level, is_content))
    else:
        sel = [(r, r[1], False) for r in rows if r[2].lower() not in SENTINELS]
    stack, seen, emitted, dups = [], set(), [], []
    for r, level, is_content in sel:
        stack = stack[:max(0, min(len(stack), level))]
        p = r[2] if (not stack or is_content) else "_".join(stack + [r[2]])
        if p in seen:
            dups.append((r[0], r[2], p))
            continue
        seen.add(p)
        ft = r[3] if r[3] is not None else "unknown"
        emitted.append((p, r[2], ft, r[4] if r[4] is not None else "", level))
        if ft.lower() in ("object", "array[object]") and level < 10 and not is_content:
            stack = stack + [r[2]]
    if ci is not None:
        emitted = [e for e in emitted if e[0].lower() != "content"]
    return ci is not None, emitted, dups
