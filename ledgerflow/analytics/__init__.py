"""Advanced analytics beyond the standard reports.

The data may be heavily skewed towards one account, security or wallet. Any analysis that scans
a key's history first pre-aggregates it to one row per day or month, or splits it into blocks,
so the work per task never grows with the key's row count.
"""
