"""Generate a small synthetic market with a high rate of otherwise rare data quality issues."""

import datetime
import random

from panelrank.sources import market
from tests.building import INF, NAN, write_input

PENNY = 11
CONSTANT = 12
NEVER_PRICED = 13
HOT = 14
NEWCOMER = 99
CODES = (-(2**63), -5, 0, 1, 2, 3, 4, PENNY, CONSTANT, NEVER_PRICED, HOT, 2**40)
EDGE_CASE_FACTORS = (0.5, 1 / 3, 1 / 1.1, 10.0, 0.2, 3.0, None, NAN, 0.0, 0.001)

_HEADER = "RowId,Date,SecuritiesCode,Open,High,Low,Close,Volume,AdjustmentFactor,ExpectedDividend"
# Deliberately corrupted files.
CSV_TEXTS = (
    None,
    "",
    "Date,SecuritiesCode",
    f"{_HEADER},SupervisionFlag,Target\nr1,2021-04-01,1,1,2,.5,1.5e0,100.0,1.,,tRuE,-0.01\n",
    "\ufeffDate,SecuritiesCode,Close\r\n2021-04-01, 7 ,NA\r\n\r\n"
    "2021-02-30,7,1\r\n2021-04-02,+8,inf",
    'Close,"Date",Note,SecuritiesCode,Close\n"1.5","2021-04-01","a, ""b""",9,x\n'
    '1,2021-04-01,"a,9,2',
    'RowId,Date,SecuritiesCode\n"",2021-04-01,1\n"a""",2021-04-01,1\na"b,2021-04-01,1\n"a"b,,1',
    "Date,SecuritiesCode,Volume\nDate,SecuritiesCode,Volume\n2021-04-01,1,1.5\n2021-04-01,1\n \n",
    "Date,SecuritiesCode,Open\n2021-4-1,1,1\n2021-04-01,1.0,1\n2021-04-01,1,1e999\n2021-04-01,1,1d",
    "Date,SecuritiesCode,Low\n2021-04-01,99999999999999999999,1\n2021-04-01,１,1\n2021-04-01,1,1,",
    "date, SecuritiesCode,備考\n2021-04-01,1,終値",
)


def weekdays(start_date: str, end_date: str) -> list[datetime.date]:
    """Return the weekdays between two ISO dates, inclusive."""
    start = datetime.date.fromisoformat(start_date)
    end = datetime.date.fromisoformat(end_date)
    days = (start + datetime.timedelta(n) for n in range((end - start).days + 1))
    return [date for date in days if date.weekday() < 5]


HISTORY_DAYS = weekdays("2022-03-14", "2022-07-15")
SUPPLEMENT_DAYS = weekdays("2022-07-13", "2022-08-02")
FEED_DAYS = weekdays("2022-08-01", "2022-08-05")


def write_dirty_market(folder: str, seed: int) -> None:
    """Write all nine input tables."""
    rng = random.Random(seed)
    requested_days = [HISTORY_DAYS[-1], *FEED_DAYS, datetime.date(2022, 9, 1)]
    tables = {
        market.PRICES: _assign_row_seq(rng, _prices(rng, HISTORY_DAYS, CODES)),
        market.SUPPLEMENT: _assign_row_seq(
            rng, _prices(rng, SUPPLEMENT_DAYS, CODES[2:])
        ),
        market.FEED: _make_feed(rng),
        market.PRICE_FILES: [
            {"file_id": n, "file_name": f"{n // 2}.csv", "csv_text": text}
            for n, text in enumerate(CSV_TEXTS)
        ],
        market.STOCK_LIST: [
            _make_listing(rng, code) for code in (*CODES[1:-2], 500, 501)
        ],
        market.TEMPLATE: _assign_row_seq(
            rng, _keys(rng, requested_days, (*CODES, NEWCOMER, 500))
        ),
        market.LIVE_SCORES: _assign_row_seq(rng, _make_scores(rng, FEED_DAYS[:-1])),
        market.BACKTEST_SCORES: _make_backtest_scores(rng),
        market.SUBMISSIONS: _make_submissions(rng),
    }
    for table, rows in tables.items():
        rng.shuffle(rows)
        write_input(folder, table, rows)


def _keys(rng: random.Random, days, codes) -> list[dict]:
    """Generate (date, security) keys, with some missing and some duplicated."""
    return [
        {"trade_date": date, "securities_code": code}
        for date in days
        for code in codes
        for _ in range(6 if code == HOT else rng.choices((0, 1, 2), (1, 18, 1))[0])
    ]


def _assign_row_seq(rng: random.Random, rows: list[dict]) -> list[dict]:
    row_seqs = rng.sample(range(-len(rows), 2 * len(rows)), len(rows))
    return [{**row, "row_seq": row_seq} for row, row_seq in zip(rows, row_seqs)]


def _maybe_corrupt(rng: random.Random, value: float, error_rate: float) -> float | None:
    return (
        rng.choice((None, None, NAN, INF, -INF, 0.0))
        if rng.random() < error_rate
        else value
    )


def _prices(rng: random.Random, days, codes) -> list[dict]:
    def make_bar(code: int) -> dict:
        error_rate = 0.0 if code in (1, 2, CONSTANT) else 0.06
        close = {
            PENNY: rng.choice((0.01, 0.04, 0.05, 0.12, 0.45, 3.0)),
            CONSTANT: 297.3,
            NEVER_PRICED: NAN,
        }.get(code, rng.randrange(18_000, 22_000) / 20)
        prices = {
            f"{name}_price": _maybe_corrupt(rng, close * scale, error_rate)
            for name, scale in (
                ("open", rng.uniform(0.9, 1.1)),
                ("high", rng.uniform(1.1, 1.2)),
            )
        }
        return prices | {
            "low_price": _maybe_corrupt(rng, close * 0.9, error_rate),
            "close_price": _maybe_corrupt(rng, close, error_rate),
            "volume": (
                None
                if rng.random() < error_rate
                else rng.choice((0, 100, 5_000, 10**12))
            ),
            "adjustment_factor": (
                rng.choice(EDGE_CASE_FACTORS) if rng.random() < 2 * error_rate else 1.0
            ),
            "expected_dividend": rng.choice((5.0, 0.0, -1.0, NAN, *[None] * 20)),
            "supervision_flag": rng.choice((True, False, None)),
            "target_return": _maybe_corrupt(rng, rng.gauss(0, 0.02), error_rate),
        }

    return [key | make_bar(key["securities_code"]) for key in _keys(rng, days, codes)]


def _make_feed(rng: random.Random) -> list[dict]:
    rows = _assign_row_seq(rng, _prices(rng, FEED_DAYS, (*CODES, NEWCOMER)))
    for row in rows:
        delay = rng.choices((0, 1, -1), (20, 2, row["trade_date"] > FEED_DAYS[0]))[0]
        row["delivery_date"] = row["trade_date"] + datetime.timedelta(delay)
    return rows + rng.sample(rows, 15)


def _make_listing(rng: random.Random, code: int) -> dict:
    raw_codes = (
        "50",
        " 7 ",
        "0110",
        "3.0",
        "1e2",
        "-",
        "n/a",
        "",
        None,
        "５",
        "1d",
        "NaN",
        "1e999",
    )
    return {
        "securities_code": code,
        "security_name": 'Made-up "Works", Ltd.\n株式',
        **{
            name: rng.choice(raw_codes)
            for name in ("sector33_code", "sector17_code", "size_code")
        },
        "market_cap": rng.choice((1e9, 5e7, 0.0, -1.0, -0.5, NAN, None)),
        "issued_shares": _maybe_corrupt(rng, rng.uniform(1e5, 1e7), 0.3),
        "universe0": rng.choice((True, False, None)),
    }


def _make_scores(rng: random.Random, days) -> list[dict]:
    values = (0.0, -0.0, 0.01, 0.01, -0.02, 0.3)
    return [
        key | {"score": _maybe_corrupt(rng, rng.choice((*values, rng.random())), 0.2)}
        for key in _keys(rng, days, (*CODES, 500))
    ]


def _make_backtest_scores(rng: random.Random) -> list[dict]:
    scores_by_model = {
        "trees": _make_scores(rng, HISTORY_DAYS[-12:]),
        "Trees ": _make_scores(rng, HISTORY_DAYS[-3:]),
        "flat": [row | {"score": 0.1} for row in _make_scores(rng, HISTORY_DAYS[-4:])],
        "silent": [
            row | {"score": None} for row in _make_scores(rng, HISTORY_DAYS[-1:])
        ],
        "lonely": [{"trade_date": HISTORY_DAYS[5], "securities_code": 1, "score": 0.2}],
        "unlabelled": _make_scores(rng, FEED_DAYS[:2]),
    }
    return _assign_row_seq(
        rng,
        [
            row | {"model_name": name}
            for name, rows in scores_by_model.items()
            for row in rows
        ],
    )


def _make_submissions(rng: random.Random) -> list[dict]:
    def make_ranking(days, codes, rank_fn=lambda position: position) -> list[dict]:
        return [
            {
                "trade_date": date,
                "securities_code": code,
                "given_rank": rank_fn(position),
            }
            for date in days
            for position, code in enumerate(rng.sample(codes, len(codes)))
        ]

    days = HISTORY_DAYS[-5:]
    submissions = (
        make_ranking(days, CODES),
        make_ranking(days, (1, 2, CONSTANT)),
        make_ranking(days[:1], (1, 2)),
        make_ranking(days, (1,)),
        make_ranking(days, (1, 2, 500)),
        make_ranking(days, CODES, lambda position: position + 1),
        make_ranking(days, CODES, lambda position: position // 2),
        make_ranking(days, CODES, lambda position: position or None),
        make_ranking(days[:2], CODES, lambda position: None),
        make_ranking(days[:2], (1, 2, CONSTANT)) + make_ranking(days[:1], (1,)) * 500,
    )
    return [
        row | {"submission_id": n} for n, rows in enumerate(submissions) for row in rows
    ]
