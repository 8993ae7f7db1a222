-- One row per distinct line_id of the feed; rows sharing a line_id are identical.
SELECT DISTINCT line_id, ticker, received_at, body FROM quote_lines
