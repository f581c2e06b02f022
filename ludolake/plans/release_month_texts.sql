-- Every distinct store release text with the first day of the month it names.
WITH t AS (
    SELECT release_date_date AS release_text, count(*) AS rows
    FROM store_details_raw WHERE release_date_date IS NOT NULL GROUP BY release_date_date),
p AS (
    SELECT release_text, rows,
           regexp_extract(release_text, '(^|[^0-9])([0-9]{4})([^0-9]|$)', 2) AS yr,
           regexp_extract(release_text, '(^|[^0-9])([0-9]{1,2})月', 2) AS cjk,
           list_filter(list_transform(regexp_extract_all(lower(release_text), '\p{L}{3,}'),
                                      lambda w: substr(w, 1, 3)),
                       lambda w: w IN ('jan', 'feb', 'mar', 'mär', 'apr', 'may', 'mai', 'jun', 'jul', 'aug',
                                  'sep', 'oct', 'okt', 'nov', 'dec', 'dez', 'янв', 'фев', 'мар', 'апр',
                                  'мая', 'май', 'июн', 'июл', 'авг', 'сен', 'окт', 'ноя', 'дек'))[1] AS w
    FROM t),
m AS (
    SELECT release_text, rows, yr,
           CASE WHEN cjk <> '' THEN CAST(cjk AS INTEGER)
                ELSE CASE w WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'mär' THEN 3
                            WHEN 'apr' THEN 4 WHEN 'may' THEN 5 WHEN 'mai' THEN 5 WHEN 'jun' THEN 6
                            WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10
                            WHEN 'okt' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 WHEN 'dez' THEN 12
                            WHEN 'янв' THEN 1 WHEN 'фев' THEN 2 WHEN 'мар' THEN 3 WHEN 'апр' THEN 4
                            WHEN 'мая' THEN 5 WHEN 'май' THEN 5 WHEN 'июн' THEN 6 WHEN 'июл' THEN 7
                            WHEN 'авг' THEN 8 WHEN 'сен' THEN 9 WHEN 'окт' THEN 10 WHEN 'ноя' THEN 11
                            WHEN 'дек' THEN 12 END END AS mon
    FROM p)
SELECT release_text,
       CASE WHEN yr <> '' AND mon BETWEEN 1 AND 12 THEN make_date(CAST(yr AS INTEGER), mon, 1) END AS release_date,
       rows
FROM m
