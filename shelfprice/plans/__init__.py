"""Jobs over a folder of stored tables: each takes (spark, base) and returns a DataFrame.

`base` holds one Parquet dataset per table (`price_history`, `snapshots`,
`messages`, ...). Jobs that write put their tables in a fresh folder under the
session's checkpoint folder and return what they read back.
"""
