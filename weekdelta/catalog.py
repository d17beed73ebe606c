"""Metric catalog and table layouts for weekly equity snapshots.

The catalog is one immutable value that every operator takes as an
argument, so the same operators work for any keyed, dated table whose
metrics are described the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

DATE = "target_date"
CODE = "code"
IDENTITY = ("code", "name", "sector")
URL_COLUMNS = ("url_val", "url_quote", "url_fin")

SPINE = "listings"
FEEDS = ("valuations", "fin_ratios", "scorecards")
TABLES = (SPINE,) + FEEDS

# Declared columns of the four dated tables, all text, in stored order.
TABLE_COLUMNS = {
    "listings": ("target_date", "code", "name", "url_val", "url_quote", "url_fin"),
    "valuations": ("target_date", "code", "sector", "price", "per", "yield_rate",
                   "pbr", "roe", "earning_yield"),
    "fin_ratios": ("target_date", "code", "sales_growth", "op_profit_growth",
                   "op_margin", "roe", "roa", "equity_ratio", "dividend_payout"),
    "scorecards": ("target_date", "code", "rating", "sales", "profit", "scale",
                   "cheap", "growth", "profitab", "safety", "risk", "return_rate",
                   "liquidity", "trend", "forex", "technical"),
}

# Header labels of the written report's non-metric columns.
REPORT_DATES = "report_dates"
COLUMN_LABELS = {"report_dates": "日付", "code": "コード", "name": "企業名", "sector": "セクター"}

# Background colours of a rise and a fall.
RISE_COLOR = "#f4cccc"
FALL_COLOR = "#cfe2f3"


@dataclass(frozen=True)
class Metric:
    name: str      # catalog name, unique across feeds
    feed: str      # table that supplies it
    column: str    # column name inside that table
    label: str     # report header label
    percent: bool  # percent text is turned into a fraction


@dataclass(frozen=True)
class Catalog:
    metrics: tuple[Metric, ...]

    @property
    def names(self) -> list[str]:
        return [m.name for m in self.metrics]

    @property
    def labels(self) -> list[str]:
        return [m.label for m in self.metrics]

    @property
    def percent_names(self) -> list[str]:
        return [m.name for m in self.metrics if m.percent]

    def for_feed(self, feed: str) -> list[Metric]:
        return [m for m in self.metrics if m.feed == feed]

    def label_of(self, name: str) -> str:
        for m in self.metrics:
            if m.name == name:
                return m.label
        return name


def _m(name, feed, label, percent=False, column=None):
    return Metric(name, feed, column or name, label, percent)


# The 27 indicators in report order, with their report labels (the
# parentheses are full-width) and which ten are percents.
EQUITY_CATALOG = Catalog((
    _m("price", "valuations", "株価"),
    _m("per", "valuations", "予想PER"),
    _m("yield_rate", "valuations", "予想配当利回り", True),
    _m("pbr", "valuations", "PBR（実績）"),
    _m("roe_n", "valuations", "ROE（予想）", True, column="roe"),
    _m("earning_yield", "valuations", "株式益回り（予想）", True),
    _m("sales_growth", "fin_ratios", "増収率", True),
    _m("op_profit_growth", "fin_ratios", "経常増益率", True),
    _m("op_margin", "fin_ratios", "売上高経常利益率", True),
    _m("roe_s", "fin_ratios", "ROE", True, column="roe"),
    _m("roa", "fin_ratios", "ROA", True),
    _m("equity_ratio", "fin_ratios", "株主資本比率", True),
    _m("dividend_payout", "fin_ratios", "配当性向", True),
    _m("rating", "scorecards", "レーティング"),
    _m("sales", "scorecards", "売上高予想"),
    _m("profit", "scorecards", "経常利益予想"),
    _m("scale", "scorecards", "規模"),
    _m("cheap", "scorecards", "割安度"),
    _m("growth", "scorecards", "成長"),
    _m("profitab", "scorecards", "収益性"),
    _m("safety", "scorecards", "安全性"),
    _m("risk", "scorecards", "リスク"),
    _m("return_rate", "scorecards", "リターン"),
    _m("liquidity", "scorecards", "流動性"),
    _m("trend", "scorecards", "トレンド"),
    _m("forex", "scorecards", "為替"),
    _m("technical", "scorecards", "テクニカル"),
))

# Columns of the merged panel, in order.
PANEL_COLUMNS = (DATE, "code", "name", "sector", *EQUITY_CATALOG.names, *URL_COLUMNS)
