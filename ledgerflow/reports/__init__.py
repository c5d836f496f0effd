"""Standard reports over stored transactions, orders, wallets and snapshots.

Amounts are summed as is, without currency conversion.
"""
