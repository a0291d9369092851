"""Marketplace seller analytics on Spark.

Landed API responses, HTML pages and spreadsheet reports from marketplace
seller accounts become daily tables: advertising ledgers, search funnels,
category leaderboard positions, shelf prices, product ratings and price-check
reports.  Every job is a DataFrame plan; the only Python that runs inside
tasks is the HTML and workbook decoding in ``marketlens.sources``.
"""

__version__ = "0.1.0"
