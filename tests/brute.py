"""Plain-Python, week-by-week versions of the weekly list rules, used to check the one-job replays."""

from __future__ import annotations


def current_list(rankings: list[dict], run_date, n=20, pct=5):
    rows = [r for r in rankings if r["updatedat"] <= run_date and (r["yearlyhigh"] - r["ltp"]) * 100 <= pct * r["ltp"]]
    rows.sort(key=lambda r: (-r["updatedat"].toordinal(), r["diff_rank"], r["symbol"]))
    return rows[:n]


def replay(rankings: list[dict], run_dates: list, n=20):
    """Returns (final signals, changes per run, listed symbols per run, snapshot versions)."""
    stored: dict = {}
    changes = []
    listed = {}
    versions: dict = {}
    for i, day in enumerate(sorted(run_dates)):
        cur = current_list(rankings, day, n)
        cur_symbols = {r["symbol"] for r in cur}
        listed[day] = cur_symbols
        if i == 0:
            ch = [dict(r, buyorsell="buy") for r in cur]
        else:
            held = {k[0] for k, v in stored.items() if v["buyorsell"] == "buy"}
            sells = [dict(v, buyorsell="sell") for k, v in stored.items() if k[0] not in cur_symbols]
            buys = [dict(r, buyorsell="buy") for r in cur if r["symbol"] not in held]
            ch = sells + buys
        for c in ch:
            stored[(c["symbol"], c["updatedat"])] = c
            changes.append(dict(c, run_date=day))
        newest = {}
        for (sym, upd), v in stored.items():
            if sym not in newest or upd > newest[sym]["updatedat"]:
                newest[sym] = v
        for sym, v in newest.items():
            hist = versions.setdefault(sym, [])
            if not hist:
                hist.append(dict(v, valid_from=v["updatedat"], valid_to=None))
            elif hist[-1]["valid_from"] < v["updatedat"]:
                hist[-1]["valid_to"] = v["updatedat"]
                hist.append(dict(v, valid_from=v["updatedat"], valid_to=None))
    return list(stored.values()), changes, listed, [v for h in versions.values() for v in h]


def events(listed: dict):
    out = []
    days = sorted(listed)
    prev: set = set()
    for i, day in enumerate(days):
        cur = listed[day]
        out += [(s, day, "entry") for s in cur - prev]
        if i > 0:
            out += [(s, day, "exit") for s in prev - cur]
        prev = cur
    return out


def fixed_size(quotes_by_date: dict, size=10, pct=5):
    """quotes_by_date: date -> {symbol: (company, ltp, yearlyhigh)} for every accepted symbol."""
    rows = []
    held: set = set()
    for day in sorted(quotes_by_date):
        q = quotes_by_date[day]
        elig = {s: v for s, v in q.items() if v[1] is not None and v[2] is not None and 20 < v[1] < 50000 and v[2] - v[1] >= 0}
        top = sorted(elig, key=lambda s: (elig[s][2] - elig[s][1], s))[:size]
        buys = []
        for s in sorted(held):
            company, ltp, high = q.get(s, (None, None, None))
            if s in top and (high - ltp) * 100 < pct * high:
                buys.append(s)
                rows.append((company, s, ltp, "buy", day))
            else:
                rows.append((company, s, ltp, "sell", day))
        for s in sorted((s for s in elig if s not in held), key=lambda s: (elig[s][2] - elig[s][1], s)):
            if len(buys) >= size:
                break
            buys.append(s)
            rows.append((q[s][0], s, q[s][1], "buy", day))
        held = set(buys)
    return rows
