WITH bills AS (
    SELECT *, list_filter(
        string_split(translate(memo, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' '),
        lambda word: word <> '') AS words
    FROM $ledger_entries
    WHERE entry_type = 'Vendor' AND account_id IS NOT NULL AND amount_usd IS NOT NULL
)
SELECT entry_id, first_value(entry_id) OVER bill AS original_entry_id, month_start, account_id, amount_usd,
       (posted_at::DATE - first_value(posted_at::DATE) OVER bill)::INT AS days_after
FROM bills
WHERE len(words) > 0
WINDOW bill AS (PARTITION BY account_id, amount_usd, words ORDER BY posted_at, entry_id)
QUALIFY entry_id <> original_entry_id
