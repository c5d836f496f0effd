-- uses: checked_trades
SELECT * EXCLUDE (reason) FROM checked_trades WHERE reason IS NULL
