-- Walks down from the roots, one step at a time. Whatever is never reached lies on or behind a circle.
WITH RECURSIVE entries AS (FROM $ledger_entries),
walk AS (
    SELECT entry_id, entry_id AS root_entry_id, 0 AS depth, amount_usd,
           if(corrects_entry_id IS NULL, 'resolved', 'broken') AS status
    FROM entries
    WHERE corrects_entry_id IS NULL OR corrects_entry_id NOT IN (SELECT entry_id FROM entries)
    UNION ALL
    SELECT entries.entry_id, root_entry_id, depth + 1, entries.amount_usd, status
    FROM walk JOIN entries ON entries.corrects_entry_id = walk.entry_id
),
chains AS (
    SELECT *, count(*) OVER chain AS chain_entries, sum(ifnull(amount_usd, 0)) OVER chain AS net_amount_usd
    FROM walk WINDOW chain AS (PARTITION BY root_entry_id)
)
SELECT entry_id, root_entry_id, depth, ifnull(status, 'circular') AS chain_status, chain_entries, net_amount_usd
FROM entries LEFT JOIN chains USING (entry_id)
WHERE corrects_entry_id IS NOT NULL
