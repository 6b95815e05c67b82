WITH dated AS (
    SELECT *, (last_obsv_time AT TIME ZONE 'UTC')::DATE AS seen_on FROM merge_sightings
), placed AS (
    SELECT stock_date, epc_nbr, arg_max(facility, last_obsv_time) AS facility
    FROM (SELECT DISTINCT seen_on AS stock_date FROM dated) JOIN dated ON seen_on <= stock_date
    GROUP BY ALL
)
SELECT stock_date, upc_nbr, facility, count(*) AS qty FROM placed JOIN product_codes USING (epc_nbr) GROUP BY ALL
