"""cardlens: payment-card analytics on Spark.

Raw card feeds (transactions, cardholders, cards, merchant category codes and
fraud labels) are typed into staged tables, shaped into a star schema (one
transaction fact, customer / card / merchant-category / calendar dimensions),
summarised per customer and per month, and reported on through a small set
of measures: value, volume, activity and labelled fraud.

Every job is a DataFrame-to-DataFrame function built from Spark's own
operators, so Catalyst prunes columns, pushes filters into the Parquet scans
and plans the shuffles.
"""

from cardlens.session import build_session, work_root

__all__ = ["build_session", "work_root"]
