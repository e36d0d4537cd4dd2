"""DuckDB statements that state what some jobs return, over the input tables registered as views.

They are independent restatements used to check the Spark jobs on small
data. Money is compared in integer cents so that medians and half-up means are
exact in both engines.
"""

# Cleaned offers: legacy price parse (last match of the Brazilian or US money
# form, dots deleted, comma as decimal mark), NULL and zero prices dropped,
# one row per offer_id.
CLEANED_OFFERS_CTE = r"""
parsed AS (
    SELECT DISTINCT ON (offer_id) offer_id, product_name, price_text, store, term, url, observed_at,
        TRY_CAST(replace(replace(regexp_extract_all(price_text,
            '[0-9]{1,3}(?:[.][0-9]{3})*,[0-9]{2}|[0-9]{1,3}(?:,[0-9]{3})*[.][0-9]{2}')[-1], '.', ''), ',', '.')
            AS DECIMAL(18,2)) AS price
    FROM bronze_offers
),
silver AS (
    SELECT offer_id, product_name, price, store, term, url, observed_at,
           CAST(round(price * 100) AS BIGINT) AS pc
    FROM parsed WHERE price IS NOT NULL AND price <> 0
)"""

# Median band per term in cents: mc2 is twice the median in cents (an integer).
BAND_CTE = r"""
termed AS (SELECT * FROM silver WHERE term IS NOT NULL),
medians AS (
    SELECT term, CAST(2 * median(pc) AS BIGINT) AS mc2, count(*) AS n FROM termed GROUP BY term
),
flagged AS (
    SELECT t.*, m.mc2, (m.mc2 <= 5 * t.pc AND 2 * t.pc <= 3 * m.mc2) AS inb
    FROM termed t JOIN medians m USING (term)
),
band AS (
    SELECT * FROM (SELECT *, bool_or(inb) OVER (PARTITION BY term) AS anyin FROM flagged)
    WHERE inb OR NOT anyin
)"""

TERM_MEDIAN_SQL = f"""
WITH {CLEANED_OFFERS_CTE}, {BAND_CTE}
SELECT term, CAST(CAST(mc2 AS DECIMAL(20,3)) * 0.005 AS DECIMAL(20,3)) AS median, n FROM medians
"""

FILTER_MEDIAN_BAND_SQL = f"""
WITH {CLEANED_OFFERS_CTE}, {BAND_CTE}
SELECT offer_id, price, store, term, observed_at, CAST(CAST(mc2 AS DECIMAL(20,3)) * 0.005 AS DECIMAL(20,3)) AS median FROM band
"""

GOLD_SNAPSHOT_SQL = f"""
WITH {CLEANED_OFFERS_CTE}, {BAND_CTE}
SELECT term,
       (SELECT CAST(timezone('UTC', max(observed_at)) AS DATE) FROM termed) AS snapshot_date,
       first(store ORDER BY pc, offer_id) AS cheapest_store,
       CAST(CAST(min(pc) AS DECIMAL(18,2)) * 0.01 AS DECIMAL(18,2)) AS min_price,
       CAST(CAST((2 * sum(pc) + count(*)) // (2 * count(*)) AS DECIMAL(18,2)) * 0.01 AS DECIMAL(18,2)) AS avg_price,
       CAST(CAST(max(pc) AS DECIMAL(18,2)) * 0.01 AS DECIMAL(18,2)) AS max_price,
       count(*) AS offer_count
FROM band GROUP BY term
"""

# Gold as one refresh per day would leave it: for every day from the first to
# the last date of the data, the gold rows computed from sightings up to it.
BACKFILL_GOLD_SQL = f"""
WITH {CLEANED_OFFERS_CTE},
dated AS (SELECT *, CAST(timezone('UTC', observed_at) AS DATE) AS day FROM silver WHERE term IS NOT NULL),
days AS (
    SELECT CAST(d AS DATE) AS snapshot_date
    FROM (SELECT min(day) AS lo, max(day) AS hi FROM dated), generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)
),
grown AS (SELECT d.*, s.snapshot_date FROM dated d JOIN days s ON d.day <= s.snapshot_date),
medians AS (
    SELECT term, snapshot_date, CAST(2 * median(pc) AS BIGINT) AS mc2 FROM grown GROUP BY term, snapshot_date
),
flagged AS (
    SELECT g.*, m.mc2, (m.mc2 <= 5 * g.pc AND 2 * g.pc <= 3 * m.mc2) AS inb
    FROM grown g JOIN medians m USING (term, snapshot_date)
),
band AS (
    SELECT * FROM (SELECT *, bool_or(inb) OVER (PARTITION BY term, snapshot_date) AS anyin FROM flagged)
    WHERE inb OR NOT anyin
)
SELECT term, snapshot_date,
       first(store ORDER BY pc, offer_id) AS cheapest_store,
       CAST(CAST(min(pc) AS DECIMAL(18,2)) * 0.01 AS DECIMAL(18,2)) AS min_price,
       CAST(CAST((2 * sum(pc) + count(*)) // (2 * count(*)) AS DECIMAL(18,2)) * 0.01 AS DECIMAL(18,2)) AS avg_price,
       CAST(CAST(max(pc) AS DECIMAL(18,2)) * 0.01 AS DECIMAL(18,2)) AS max_price,
       count(*) AS offer_count
FROM band GROUP BY term, snapshot_date
"""

# Own-price ledger: per exact (term, effective_date) the entry with the highest update_seq.
CURRENT_OWN_PRICES_SQL = """
SELECT term, effective_date, arg_max(own_price, update_seq) AS own_price, max(update_seq) AS update_seq
FROM own_prices GROUP BY term, effective_date
"""

# Gold history with the own price in force each day (the latest entry on or before it).
ATTACH_OWN_PRICE_SQL = f"""
WITH gold AS ({BACKFILL_GOLD_SQL}), ledger AS ({CURRENT_OWN_PRICES_SQL})
SELECT g.term, g.snapshot_date, g.cheapest_store, g.min_price, g.avg_price, g.max_price, g.offer_count,
       l.own_price
FROM gold g ASOF LEFT JOIN ledger l ON g.term = l.term AND g.snapshot_date >= l.effective_date
"""

ATTACH_OWN_PRICE_SAME_DAY_SQL = f"""
WITH gold AS ({BACKFILL_GOLD_SQL}), ledger AS ({CURRENT_OWN_PRICES_SQL})
SELECT g.*, l.own_price
FROM gold g LEFT JOIN ledger l ON g.term = l.term AND g.snapshot_date = l.effective_date
"""

# Each term's latest gold row with the own price carried forward.
PRICED_LATEST_CTE = f"""
latest AS ({GOLD_SNAPSHOT_SQL}), ledger AS ({CURRENT_OWN_PRICES_SQL}),
priced AS (
    SELECT g.*, l.own_price
    FROM latest g ASOF LEFT JOIN ledger l ON g.term = l.term AND g.snapshot_date >= l.effective_date
)"""

COMPETITIVENESS_MATRIX_SQL = f"""
WITH {PRICED_LATEST_CTE}
SELECT term, own_price, min_price, cheapest_store, CAST(own_price - min_price AS DECIMAL(18,2)) AS gap,
       CASE WHEN own_price IS NULL OR own_price = 0 THEN 'UNDEFINED'
            WHEN (own_price - min_price) * 100 > min_price * 10 THEN 'CRITICAL'
            WHEN own_price - min_price > 0 THEN 'ABOVE_MARKET'
            WHEN (min_price - own_price) * 100 > min_price * 15 THEN 'OPPORTUNITY'
            WHEN own_price - min_price < 0 THEN 'COMPETITIVE'
            ELSE 'ALIGNED' END AS status
FROM priced
"""

# Repricing alerts on priced gold rows (the {priced} relation), one row per alerting row.
_ALERT_RULES = """
SELECT term, snapshot_date, kind, own_price, min_price, cheapest_store,
       CAST(CASE WHEN kind = 'OVERPRICED' THEN own_price - min_price ELSE min_price - own_price - 10.00 END
            AS DECIMAL(18,2)) AS suggested_change
FROM (
    SELECT *, CASE WHEN own_price IS NULL OR own_price = 0 THEN NULL
                   WHEN (own_price - min_price) * 100 > min_price * 2 THEN 'OVERPRICED'
                   WHEN (min_price - own_price) * 100 > min_price * 10 THEN 'UNDERPRICED' END AS kind
    FROM {priced}
) WHERE kind IS NOT NULL
"""

PRICE_ALERTS_SQL = f"WITH {PRICED_LATEST_CTE} " + _ALERT_RULES.format(priced="priced")

ALERT_HISTORY_SQL = f"WITH priced AS ({ATTACH_OWN_PRICE_SQL}) " + _ALERT_RULES.format(priced="priced")

FILTER_PRICE_RANGE_SQL = f"""
WITH {CLEANED_OFFERS_CTE}
SELECT offer_id, product_name, price, store, term, url, observed_at FROM silver WHERE price BETWEEN 100 AND 20000
"""

LATEST_SNAPSHOT_SQL = f"""
WITH {CLEANED_OFFERS_CTE}
SELECT offer_id, product_name, price, store, term, url, observed_at
FROM (SELECT *, max(observed_at) OVER (PARTITION BY term) AS latest FROM silver WHERE term IS NOT NULL)
WHERE observed_at = latest
"""

MARKET_KPIS_SQL = f"""
WITH {CLEANED_OFFERS_CTE}, latest AS ({GOLD_SNAPSHOT_SQL}),
snap AS (
    SELECT term, sum(pc) AS s, count(*) AS c
    FROM (SELECT *, max(observed_at) OVER (PARTITION BY term) AS lt FROM silver WHERE term IS NOT NULL)
    WHERE observed_at = lt GROUP BY term
),
sizes AS (SELECT term, count(*) AS sample FROM silver WHERE term IS NOT NULL GROUP BY term),
joined AS (
    SELECT g.term, g.min_price, g.cheapest_store,
           coalesce(CAST(CAST((2 * s.s + s.c) // (2 * s.c) AS DECIMAL(18,2)) * 0.01 AS DECIMAL(18,2)), g.min_price) AS mm,
           coalesce(z.sample, 0) AS sample
    FROM latest g LEFT JOIN snap s USING (term) LEFT JOIN sizes z USING (term)
)
SELECT term, min_price AS best_price, cheapest_store AS best_store, mm AS market_mean,
       CAST(min_price - mm AS DECIMAL(18,2)) AS gap, sample
FROM joined
"""

STORE_MIN_PRICE_SQL = f"""
WITH {CLEANED_OFFERS_CTE}
SELECT term, store, min(price) AS min_price
FROM (SELECT *, max(observed_at) OVER (PARTITION BY term) AS lt FROM silver WHERE term IS NOT NULL)
WHERE observed_at = lt AND price BETWEEN 100 AND 20000
GROUP BY term, store
"""

STORE_AVG_PRICE_SQL = f"""
WITH {CLEANED_OFFERS_CTE}
SELECT term, store, CAST(CAST((2 * sum(pc) + count(*)) // (2 * count(*)) AS DECIMAL(18,2)) * 0.01 AS DECIMAL(18,2)) AS avg_price,
       count(*) AS offers
FROM silver WHERE term IS NOT NULL GROUP BY term, store
"""

# Box-plot numbers: linear-interpolated quartiles, whiskers at the furthest prices within 1.5 IQR.
_DISPERSION = """
q AS (
    SELECT {keys}, count(*) AS n,
           quantile_cont(CAST(price AS DOUBLE), 0.25) AS q1,
           quantile_cont(CAST(price AS DOUBLE), 0.5) AS q2,
           quantile_cont(CAST(price AS DOUBLE), 0.75) AS q3
    FROM rows GROUP BY {keys}
)
SELECT {keys}, any_value(n) AS n, any_value(q1) AS q1, any_value(q2) AS q2, any_value(q3) AS q3,
       min(price) FILTER (WHERE CAST(price AS DOUBLE) >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(price) FILTER (WHERE CAST(price AS DOUBLE) <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE CAST(price AS DOUBLE) < q1 - 1.5 * (q3 - q1)
                           OR CAST(price AS DOUBLE) > q3 + 1.5 * (q3 - q1)) AS outliers
FROM rows JOIN q USING ({keys}) GROUP BY {keys}
"""

PRICE_DISPERSION_BY_STORE_SQL = (
    f"WITH {CLEANED_OFFERS_CTE}, rows AS (SELECT * FROM silver WHERE term IS NOT NULL AND price BETWEEN 100 AND 20000), "
    + _DISPERSION.format(keys="term, store")
)

PRICE_DISPERSION_BY_TERM_SQL = (
    f"WITH {CLEANED_OFFERS_CTE}, rows AS (SELECT * FROM silver WHERE term IS NOT NULL), "
    + _DISPERSION.format(keys="term")
)

OFFERS_BY_PRICE_SQL = f"""
WITH {CLEANED_OFFERS_CTE}
SELECT term, offer_id, product_name, price, store, url, observed_at FROM silver WHERE term IS NOT NULL
"""

RECENT_OFFERS_SQL = f"""
WITH {CLEANED_OFFERS_CTE}
SELECT offer_id, product_name, price, store, term, observed_at FROM silver
ORDER BY observed_at DESC, offer_id DESC LIMIT 100
"""

PRICE_SERIES_SQL = f"""
WITH {CLEANED_OFFERS_CTE}
SELECT term, store, observed_at, offer_id, price FROM silver WHERE term IS NOT NULL AND price BETWEEN 100 AND 20000
"""

CHEAPEST_OFFERS_TOPK_SQL = f"""
WITH {CLEANED_OFFERS_CTE}, {BAND_CTE},
snap AS (
    SELECT s.*, m.mc2 FROM (SELECT *, max(observed_at) OVER (PARTITION BY term) AS lt FROM termed) s
    JOIN medians m USING (term) WHERE observed_at = lt AND m.mc2 <= 5 * s.pc AND 2 * s.pc <= 3 * m.mc2
)
SELECT term, CAST(rank AS INTEGER) AS rank, offer_id, product_name, store, price, url
FROM (SELECT *, row_number() OVER (PARTITION BY term ORDER BY price, offer_id) AS rank FROM snap)
WHERE rank <= 5
"""

STORE_DAILY_MIN_SQL = f"""
WITH {CLEANED_OFFERS_CTE}
SELECT term, store, CAST(timezone('UTC', observed_at) AS DATE) AS observed_date, min(price) AS min_price,
       count(*) AS offers
FROM silver WHERE term IS NOT NULL AND price BETWEEN 100 AND 20000 GROUP BY ALL
"""

STORE_PRICE_INDEX_SQL = f"""
WITH {CLEANED_OFFERS_CTE}, {BAND_CTE}
SELECT store, CAST(timezone('UTC', observed_at) AS DATE) AS observed_date, count(*) AS offers,
       avg(pc * 2.0 / mc2) AS price_index
FROM band GROUP BY ALL
"""

REVIEW_BAND_AUDIT_SQL = f"""
WITH {CLEANED_OFFERS_CTE}, {BAND_CTE},
verdicts AS (
    SELECT offer_id, first(verdict ORDER BY reviewed_at DESC, verdict) AS verdict FROM offer_reviews GROUP BY offer_id
),
reviewed AS (
    SELECT v.verdict, t.offer_id, t.offer_id IN (SELECT offer_id FROM band) AS kept
    FROM verdicts v JOIN termed t USING (offer_id)
)
SELECT verdict, count(*) AS reviewed, count(*) FILTER (WHERE kept) AS in_band,
       count(*) FILTER (WHERE NOT kept) AS out_of_band, avg(CASE WHEN kept THEN 1.0 ELSE 0.0 END) AS in_band_share
FROM reviewed GROUP BY verdict
"""

STALE_TERMS_SQL = f"""
WITH {CLEANED_OFFERS_CTE},
as_of_day AS (SELECT CAST(timezone('UTC', max(observed_at)) AS DATE) AS d FROM silver WHERE term IS NOT NULL),
seen AS (SELECT term, max(observed_at) AS last_seen FROM silver WHERE term IS NOT NULL GROUP BY term)
SELECT t.term_id, t.term, s.last_seen,
       CAST(date_diff('day', CAST(timezone('UTC', s.last_seen) AS DATE), (SELECT d FROM as_of_day)) AS INTEGER) AS days_since
FROM search_terms t LEFT JOIN seen s USING (term)
WHERE t.active AND (s.last_seen IS NULL
      OR CAST(timezone('UTC', s.last_seen) AS DATE) < (SELECT d FROM as_of_day) - INTERVAL 7 DAY)
"""

TERM_VARIANTS_SQL = r"""
WITH texts AS (
    SELECT DISTINCT term FROM (SELECT term FROM search_terms UNION ALL SELECT term FROM bronze_offers)
    WHERE term IS NOT NULL
),
normed AS (
    SELECT term, regexp_replace(regexp_replace(lower(term), '^[\s\x{a0}\x{2000}-\x{200a}\x{3000}]+|[\s\x{a0}\x{2000}-\x{200a}\x{3000}]+$', '', 'g'),
                               '[\s\x{a0}\x{2000}-\x{200a}\x{3000}]+', ' ', 'g') AS norm
    FROM texts
),
groups AS (SELECT norm, list_sort(list(term)) AS variants FROM normed GROUP BY norm HAVING count(*) >= 2)
SELECT g.norm, g.variants, CAST(len(g.variants) AS BIGINT) AS n_variants,
       (SELECT count(DISTINCT b.offer_id) FROM bronze_offers b WHERE list_contains(g.variants, b.term)) AS offers
FROM groups g
"""

# --- Offer extraction from captured cards -------------------------------------------
# White space as Python's str.strip() sees it, for DuckDB's RE2 engine.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_TOKEN = r"R\$" + _WS + r"?[0-9.,]+"

EXTRACTION_CTE = rf"""
routed AS (
    SELECT DISTINCT c.*, p.base_url, p.extractor, p.price_floor, p.offer_cap, p.enabled,
           string_split(c.text, chr(10)) AS ls,
           regexp_extract_all(c.text, '{_TOKEN}') AS toks
    FROM card_captures c JOIN store_profiles p USING (store)
),
tokvals AS (
    SELECT *, list_transform(toks, lambda t: TRY_CAST(replace(regexp_replace(regexp_replace(t, '[^0-9,]', '', 'g'),
                 ',([^,]*)$', '.\1'), ',', '') AS DOUBLE)) AS vals,
              list_transform(toks, lambda t: TRY_CAST(replace(regexp_replace(regexp_replace(t, '[^0-9,]', '', 'g'),
                 ',([^,]*)$', '.\1'), ',', '') AS DECIMAL(38,2))) AS cents,
              list_transform(toks, lambda t: regexp_replace(t, '[^0-9,]', '', 'g')) AS parts
    FROM routed
),
lines_rule AS (
    SELECT *, list_filter(ls, lambda x: length(x) > 10 AND NOT contains(x, 'R$') AND NOT contains(x, 'Review')) AS names
    FROM tokvals WHERE extractor = 'lines'
),
lines_offers AS (
    SELECT fetch_id, card_pos,
           substring(coalesce(list_filter(names, lambda x: length(x) = list_max(list_transform(names, lambda y: length(y))))[1],
                              'Nome não detectado'), 1, 150) AS product_name,
           list_filter(ls, lambda x: contains(x, 'R$'))[1] AS price_text, store,
           CASE WHEN NOT has_anchor THEN '' ELSE base_url || href END AS url, term, observed_at, extractor, offer_cap, enabled
    FROM lines_rule
    WHERE list_filter(ls, lambda x: contains(x, 'R$'))[1] IS NOT NULL AND NOT (has_anchor AND href IS NULL)
),
anchors_rule AS (
    SELECT *, list_filter(ls, lambda x: NOT contains(x, 'Frete') AND NOT contains(x, 'Review') AND NOT contains(x, '%')) AS clean
    FROM tokvals WHERE extractor = 'anchors'
),
anchors_offers AS (
    SELECT fetch_id, card_pos,
           substring(list_filter(clean, lambda x: length(x) = list_max(list_transform(clean, lambda y: length(y))))[1], 1, 150) AS product_name,
           list_filter(ls, lambda x: contains(x, 'R$'))[1] AS price_text, store,
           CASE WHEN starts_with(href, '/') THEN base_url || href ELSE href END AS url, term, observed_at, extractor, offer_cap, enabled
    FROM anchors_rule
    WHERE contains(text, 'R$') AND length(text) > 20 AND href IS NOT NULL AND len(clean) > 0
),
element_rule AS (
    SELECT *, coalesce(nullif(regexp_replace(price_element, '^{_WS}+|{_WS}+$', '', 'g'), ''), toks[1]) AS pt
    FROM tokvals WHERE extractor = 'price_element'
),
element_offers AS (
    SELECT fetch_id, card_pos,
           substring(coalesce(nullif(anchor_title, ''), regexp_replace(anchor_text, '^{_WS}+|{_WS}+$', '', 'g')), 1, 150) AS product_name,
           pt AS price_text, store,
           CASE WHEN starts_with(href, '/') THEN base_url || href ELSE href END AS url, term, observed_at, extractor, offer_cap, enabled
    FROM element_rule
    WHERE has_anchor AND TRY_CAST(replace(regexp_replace(regexp_replace(pt, '[^0-9,]', '', 'g'), ',([^,]*)$', '.\1'), ',', '') AS DOUBLE)
          > CAST(price_floor AS DOUBLE)
      AND regexp_matches(regexp_replace(pt, '[^0-9,]', '', 'g'), '[0-9]')
),
token_rule AS (
    SELECT *, CASE WHEN heading IS NOT NULL THEN heading ELSE coalesce(nullif(anchor_title, ''), anchor_text) END AS nm,
           list_min(list_filter(list_zip(vals, cents), lambda x: x[1] > CAST(price_floor AS DOUBLE))) AS best
    FROM tokvals WHERE extractor = 'min_token'
),
token_offers AS (
    SELECT fetch_id, card_pos, substring(nm, 1, 150) AS product_name,
           'R$ ' || translate(format('{{:,.2f}}', best[2]), ',.', '.,') AS price_text, store,
           CASE WHEN starts_with(href, '/') THEN base_url || href ELSE href END AS url, term, observed_at, extractor, offer_cap, enabled
    FROM token_rule
    WHERE has_anchor AND NOT coalesce(contains(nm, 'O que você procurava'), false)
      AND NOT list_bool_or(list_transform(parts, lambda p: p <> '' AND NOT regexp_matches(p, '[0-9]')))
      AND best IS NOT NULL
),
anchors_first AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fetch_id, url ORDER BY card_pos) AS lr FROM anchors_offers)
    WHERE lr = 1
),
anchors_capped AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY card_pos) AS pos FROM anchors_first)
    WHERE offer_cap IS NULL OR pos <= offer_cap
)"""

_OFFER_COLS = "fetch_id, card_pos, product_name, price_text, store, url, term, observed_at"

OFFERS_FROM_LINES_SQL = f"WITH {EXTRACTION_CTE} SELECT {_OFFER_COLS} FROM lines_offers"
OFFERS_FROM_ANCHORS_SQL = f"WITH {EXTRACTION_CTE} SELECT {_OFFER_COLS} FROM anchors_offers"
OFFERS_FROM_PRICE_ELEMENT_SQL = f"WITH {EXTRACTION_CTE} SELECT {_OFFER_COLS} FROM element_offers"
OFFERS_FROM_MIN_TOKEN_SQL = f"WITH {EXTRACTION_CTE} SELECT {_OFFER_COLS} FROM token_offers"
DEDUPE_OFFER_URLS_SQL = f"WITH {EXTRACTION_CTE} SELECT {_OFFER_COLS} FROM anchors_first"
CAP_OFFERS_PER_FETCH_SQL = f"WITH {EXTRACTION_CTE} SELECT {_OFFER_COLS} FROM anchors_capped"
COLLECT_OFFERS_SQL = f"""WITH {EXTRACTION_CTE}
SELECT {_OFFER_COLS} FROM (
    SELECT {_OFFER_COLS}, enabled FROM lines_offers
    UNION ALL SELECT {_OFFER_COLS}, enabled FROM anchors_capped
    UNION ALL SELECT {_OFFER_COLS}, enabled FROM element_offers
    UNION ALL SELECT {_OFFER_COLS}, enabled FROM token_offers
) WHERE enabled
"""

PRICE_CANDIDATES_SQL = rf"""
WITH cards AS (SELECT DISTINCT fetch_id, card_pos, text FROM card_captures),
toks AS (SELECT fetch_id, card_pos, regexp_extract_all(text, '{_TOKEN}') AS ts FROM cards),
flat AS (SELECT fetch_id, card_pos, unnest(ts) AS token, unnest(range(len(ts))) AS token_pos FROM toks)
SELECT fetch_id, card_pos, CAST(token_pos AS BIGINT) AS token_pos, token,
       CASE WHEN regexp_matches(regexp_replace(token, '[^0-9,]', '', 'g'), '[0-9]')
            THEN TRY_CAST(replace(regexp_replace(regexp_replace(token, '[^0-9,]', '', 'g'), ',([^,]*)$', '.\1'), ',', '') AS DOUBLE)
       END AS loose_value
FROM flat
"""

PLAN_FETCHES_SQL = f"""
WITH {CLEANED_OFFERS_CTE}
SELECT t.term, p.store, p.search_prefix || replace(t.term, ' ', p.space_rule) AS search_url
FROM (SELECT DISTINCT term FROM silver WHERE term IS NOT NULL) t CROSS JOIN store_profiles p
WHERE p.enabled
"""

# --- Layers read back after writing ---------------------------------------------------
READ_BRONZE_VALIDATED_SQL = """
SELECT offer_id, product_name, price_text, store, url, term, observed_at, loaded_at, CAST(timezone('UTC', observed_at) AS DATE) AS observed_date FROM bronze_offers
WHERE offer_id IS NOT NULL AND store IS NOT NULL AND observed_at IS NOT NULL
"""

IMPORT_JSON_SNAPSHOTS_SQL = r"""
WITH parsed AS (
    SELECT file_name, term, CAST(body AS JSON) AS doc FROM json_snapshots WHERE json_valid(body)
),
arrays AS (
    SELECT file_name, term, CAST(doc AS JSON[]) AS elems FROM parsed WHERE json_type(doc) = 'ARRAY'
),
flat AS (
    SELECT file_name, term, unnest(elems) AS e, unnest(range(len(elems))) AS elem_pos FROM arrays
)
SELECT file_name, CAST(elem_pos AS BIGINT) AS elem_pos, term,
       json_extract_string(e, '$.produto') AS product_name,
       CAST(round(CAST(CAST(json_extract(e, '$.preco_atual') AS DOUBLE) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS price,
       json_extract_string(e, '$.loja') AS store,
       json_extract_string(e, '$.link') AS url,
       CASE WHEN regexp_full_match(json_extract_string(e, '$.timestamp'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN timezone('UTC', TRY_STRPTIME(json_extract_string(e, '$.timestamp'), '%Y-%m-%d %H:%M:%S')) END AS observed_at
FROM flat
"""

REFRESH_SILVER_SQL = f"""
WITH {CLEANED_OFFERS_CTE}
SELECT offer_id, product_name, price, store, term, url, observed_at FROM silver
"""

REPLACE_GOLD_DAY_SQL = BACKFILL_GOLD_SQL

RECORD_OWN_PRICES_SQL = "SELECT DISTINCT term, effective_date, own_price, update_seq, entered_at FROM own_prices"

EXPORT_ANALYSIS_REPORT_SQL = f"""
WITH {CLEANED_OFFERS_CTE}
SELECT term, observed_at, product_name, store, price, offer_id FROM silver
WHERE term IS NOT NULL AND price BETWEEN 100 AND 20000
"""

EXPORT_MARKET_REPORT_SQL = f"""
WITH {CLEANED_OFFERS_CTE}
SELECT term, offer_id, product_name, price, store, url, observed_at FROM silver WHERE term IS NOT NULL
"""

MERGE_SILVER_INCREMENT_SQL = f"""
WITH {CLEANED_OFFERS_CTE},
batches AS (
    SELECT offer_id, max(CAST(timezone('UTC', loaded_at) AS DATE)) AS d FROM bronze_offers GROUP BY offer_id
)
SELECT s.offer_id, s.product_name, s.price, s.store, s.term, s.url, s.observed_at,
       timezone('UTC', CAST(b.d + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND AS TIMESTAMP)) AS processed_at
FROM silver s JOIN batches b USING (offer_id)
"""

RUN_COUNTS_SQL = f"""
WITH {CLEANED_OFFERS_CTE}, offers AS ({COLLECT_OFFERS_SQL}), alerts AS ({PRICE_ALERTS_SQL}), g AS ({GOLD_SNAPSHOT_SQL})
SELECT 'cards' AS stage, store, count(*) AS rows FROM (SELECT DISTINCT fetch_id, card_pos, store FROM card_captures) GROUP BY store
UNION ALL SELECT 'offers', store, count(*) FROM offers GROUP BY store
UNION ALL SELECT 'bronze', store, count(DISTINCT offer_id) FROM bronze_offers GROUP BY store
UNION ALL SELECT 'silver', store, count(*) FROM silver GROUP BY store
UNION ALL SELECT 'gold', NULL, count(*) FROM g
UNION ALL SELECT 'alerts', NULL, count(*) FROM alerts
"""

# --- Price grammars and rejects ------------------------------------------------------
_COMPAT = (
    "TRY_CAST(replace(replace(regexp_extract_all({t}, "
    "'[0-9]{{1,3}}(?:[.][0-9]{{3}})*,[0-9]{{2}}|[0-9]{{1,3}}(?:,[0-9]{{3}})*[.][0-9]{{2}}')[-1], '.', ''), ',', '.') "
    "AS DECIMAL(18,2))"
)
_STRICT = (
    "TRY_CAST(replace(replace(list_filter(regexp_extract_all({t}, '[0-9][0-9.,]*[0-9]'), "
    "lambda x: regexp_full_match(x, '([0-9]{{1,3}}([.][0-9]{{3}})+|[0-9]+),[0-9]{{2}}'))[-1], '.', ''), ',', '.') "
    "AS DECIMAL(18,2))"
)

NORMALIZE_PRICES_COMPAT_SQL = f"""
SELECT DISTINCT offer_id, price_text, {_COMPAT.format(t="price_text")} AS price FROM bronze_offers
"""

NORMALIZE_PRICES_STRICT_SQL = f"""
SELECT DISTINCT offer_id, price_text, {_STRICT.format(t="price_text")} AS price FROM bronze_offers
"""

PRICE_PARSE_AUDIT_SQL = f"""
WITH parsed AS (
    SELECT DISTINCT offer_id, store, {_COMPAT.format(t="price_text")} AS c, {_STRICT.format(t="price_text")} AS s
    FROM bronze_offers
)
SELECT store, count(*) AS offers, count(*) FILTER (WHERE c IS NULL) AS compat_null,
       count(*) FILTER (WHERE s IS NULL) AS strict_null, count(*) FILTER (WHERE c IS DISTINCT FROM s) AS disagree
FROM parsed GROUP BY store
"""

SILVER_REJECTS_SQL = f"""
WITH parsed AS (
    SELECT DISTINCT offer_id, price_text, store, term, observed_at, {_COMPAT.format(t="price_text")} AS p
    FROM bronze_offers
)
SELECT offer_id, price_text, store, term, observed_at,
       CASE WHEN price_text IS NULL THEN 'null_text' WHEN p IS NULL THEN 'no_price' ELSE 'zero_price' END AS reason
FROM parsed WHERE p IS NULL OR p = 0
"""

BRONZE_REDELIVERY_DEDUPE_SQL = """
SELECT offer_id, any_value(store) AS store, any_value(term) AS term, any_value(observed_at) AS observed_at,
       count(*) AS copies
FROM bronze_offers GROUP BY offer_id HAVING count(*) > 1
"""

# --- Gold derivatives -----------------------------------------------------------------
TERM_PRICE_STATS_SQL = f"""
WITH g AS ({GOLD_SNAPSHOT_SQL})
SELECT term, min_price, avg_price, max_price, offer_count FROM g
"""

CHEAPEST_STORE_SQL = f"""
WITH {CLEANED_OFFERS_CTE}, {BAND_CTE}
SELECT term, first(store ORDER BY pc, offer_id) AS cheapest_store,
       CAST(CAST(min(pc) AS DECIMAL(18,2)) * 0.01 AS DECIMAL(18,2)) AS min_price,
       first(offer_id ORDER BY pc, offer_id) AS offer_id
FROM band GROUP BY term
"""

LATEST_GOLD_SQL = f"""
WITH g AS ({BACKFILL_GOLD_SQL})
SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY term ORDER BY snapshot_date DESC) = 1
"""

TRACKED_TERMS_SQL = f"""
WITH {CLEANED_OFFERS_CTE}
SELECT DISTINCT term FROM silver WHERE term IS NOT NULL
"""

MIN_PRICE_CHANGE_SQL = f"""
WITH g AS ({BACKFILL_GOLD_SQL})
SELECT term, snapshot_date, min_price,
       CAST(nullif(min_price - lag(min_price) OVER (PARTITION BY term ORDER BY snapshot_date), 0) AS DECIMAL(18,2))
           AS change
FROM g
"""

BUY_BOX_SHARE_SQL = f"""
WITH g AS ({BACKFILL_GOLD_SQL})
SELECT term, cheapest_store, count(*) AS days,
       count(*) / sum(count(*)) OVER (PARTITION BY term) AS share
FROM g GROUP BY term, cheapest_store
"""

GOLD_HISTORY_SQL = ATTACH_OWN_PRICE_SQL

FETCH_COVERAGE_SQL = f"""
WITH plan AS ({PLAN_FETCHES_SQL}), offers AS ({COLLECT_OFFERS_SQL}),
fetches AS (SELECT DISTINCT term, store, fetch_id FROM card_captures),
per_fetch AS (SELECT fetch_id, count(*) AS n FROM offers GROUP BY fetch_id),
fstats AS (
    SELECT f.term, f.store, count(*) AS fetches, count(*) FILTER (WHERE p.n IS NULL) AS empty_fetches
    FROM fetches f LEFT JOIN per_fetch p USING (fetch_id) GROUP BY f.term, f.store
),
ostats AS (SELECT term, store, count(*) AS offers, max(observed_at) AS last_offer_at FROM offers GROUP BY term, store)
SELECT p.term, p.store, coalesce(f.fetches, 0) AS fetches, coalesce(o.offers, 0) AS offers,
       coalesce(f.empty_fetches, 0) AS empty_fetches, o.last_offer_at
FROM plan p LEFT JOIN fstats f USING (term, store) LEFT JOIN ostats o USING (term, store)
"""

# Scorecard: each term's latest priced gold row, its change from the previous day, and margin status.
TERM_SCORECARD_SQL = f"""
WITH {PRICED_LATEST_CTE},
history AS ({BACKFILL_GOLD_SQL}),
changes AS (
    SELECT term, snapshot_date,
           CAST(nullif(min_price - lag(min_price) OVER (PARTITION BY term ORDER BY snapshot_date), 0) AS DECIMAL(18,2))
               AS change
    FROM history
)
SELECT p.term, p.snapshot_date, p.min_price AS best_price, c.change, p.avg_price, p.cheapest_store,
       CASE WHEN p.own_price > 0 THEN p.own_price END AS own_cost,
       CASE WHEN p.own_price IS NULL OR p.own_price <= 0 THEN NULL
            WHEN p.min_price < p.own_price THEN 'CRITICAL'
            WHEN (p.min_price - p.own_price) * 100 < p.own_price * 15 THEN 'WARNING'
            ELSE 'OK' END AS margin_status
FROM priced p LEFT JOIN changes c USING (term, snapshot_date)
"""

MATCHED_PRICE_INDEX_SQL = f"""
WITH {CLEANED_OFFERS_CTE}, {BAND_CTE},
weekly AS (
    SELECT store, url, CAST(date_trunc('week', timezone('UTC', observed_at)) AS DATE) AS week, avg(pc) AS mean
    FROM band WHERE url <> '' GROUP BY ALL
),
changes AS (
    SELECT n.store, n.week, count(b.mean) AS matched, exp(avg(ln(n.mean / b.mean))) AS change
    FROM weekly n LEFT JOIN weekly b ON b.store = n.store AND b.url = n.url AND b.week = n.week - 7
    GROUP BY ALL
)
SELECT *, 100 * exp(sum(coalesce(ln(change), 0)) OVER (PARTITION BY store ORDER BY week)) AS price_index FROM changes
"""

PRICE_CUT_FOLLOWERS_SQL = f"""
WITH daily AS ({STORE_DAILY_MIN_SQL}),
steps AS (SELECT *, lag(min_price) OVER (PARTITION BY term, store ORDER BY observed_date) AS earlier FROM daily),
cuts AS (SELECT term, store, observed_date AS day FROM steps WHERE min_price * 100 <= earlier * 95),
led AS (
    SELECT c.term, c.day, c.store AS leader, f.store AS follower
    FROM cuts c JOIN (SELECT DISTINCT term, store FROM daily) f ON f.term = c.term AND f.store <> c.store
),
judged AS (
    SELECT leader, follower,
           EXISTS (SELECT 1 FROM cuts c WHERE c.term = led.term AND c.store = follower AND c.day - led.day BETWEEN 1 AND 3) AS answered,
           EXISTS (SELECT 1 FROM cuts c WHERE c.term = led.term AND c.store = follower AND led.day - c.day BETWEEN 1 AND 3) AS preceded
    FROM led
)
SELECT leader, follower, count(*) AS cuts, count(*) FILTER (WHERE answered) AS answered,
       count(*) FILTER (WHERE preceded) AS preceded, count(*) FILTER (WHERE answered) / count(*) AS answered_share
FROM judged GROUP BY leader, follower
"""

# Gold as if one store had delivered nothing on one day.
WITHDRAW_BAD_ROUND_SQL = BACKFILL_GOLD_SQL.replace(
    "FROM bronze_offers",
    """FROM (SELECT * FROM bronze_offers WHERE NOT (store = 'Praça Aurora'
          AND observed_at >= TIMESTAMPTZ '2026-02-10 00:00:00+00' AND observed_at < TIMESTAMPTZ '2026-02-11 00:00:00+00'))""",
)

RETIRE_OLD_BRONZE_SQL = f"""
WITH {CLEANED_OFFERS_CTE}
SELECT term, price, count(*) AS offers, min(offer_id) AS first_offer_id, first(store ORDER BY offer_id) AS first_store
FROM silver
WHERE term IS NOT NULL AND CAST(timezone('UTC', observed_at) AS DATE)
      < (SELECT max(CAST(timezone('UTC', observed_at) AS DATE)) FROM bronze_offers) - 30
GROUP BY term, price
"""
