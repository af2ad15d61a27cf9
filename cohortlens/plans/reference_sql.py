"""Reference SQL (DuckDB dialect) stating what the report queries return.

Each constant is a complete statement over the raw exports registered as
views ``cohort_ios``, ``cohort_android``, ``ad_spend`` and ``country_map``.
The tests run them with DuckDB and compare with the Spark queries. They are
written independently of the DataFrame code, as plain relational steps.
"""

from __future__ import annotations

# ratio(n, d): n/d, signed infinity on a zero divisor, null on 0/0 or null.
_RATIO = (
    "CASE WHEN ({d}) <> 0 THEN ({n})::DOUBLE / ({d}) "
    "WHEN ({d}) = 0 AND ({n}) > 0 THEN 'inf'::DOUBLE "
    "WHEN ({d}) = 0 AND ({n}) < 0 THEN '-inf'::DOUBLE END"
)


def _ratio(n: str, d: str) -> str:
    return _RATIO.format(n=n, d=d)


def _fin(x: str) -> str:
    return f"CASE WHEN abs({x}) <> 'inf'::DOUBLE THEN {x} END"


# Cohort rows of both platforms after exclusion, before the zero fill.
KEPT_COHORTS_CTE = """
raw_cohorts AS (
    SELECT date, tracker, network, campaign, adgroup, creative, days_after_install, cohort_size,
           paying_users, sessions, revenue, revenue_total, time_spent, lifetime_value, country,
           retained_users, paying_user_size, exported_at, 'iOS' AS os
    FROM cohort_ios
    UNION ALL
    SELECT date, tracker, network, campaign, adgroup, creative, days_after_install, cohort_size,
           paying_users, sessions, revenue, revenue_total, time_spent, lifetime_value, country,
           retained_users, paying_user_size, exported_at, 'android' AS os
    FROM cohort_android
),
kept_cohorts AS (
    SELECT try_strptime(date, '%Y-%m-%d')::DATE AS date, tracker, network, campaign, adgroup,
           creative, days_after_install, cohort_size, paying_users, sessions, revenue,
           revenue_total, time_spent, lifetime_value, country, os, retained_users, paying_user_size
    FROM raw_cohorts
    WHERE network IS NULL OR network NOT IN (
        'Untrusted Devices', 'Organic', 'Off-Facebook Installs', 'Facebook Installs',
        'Instagram Installs', 'Facebook Messenger Installs', 'Owned:Web', 'Owned:HBO',
        'Earned:Social', 'Google Organic Search', 'Adwords UAC Installs', 'Apple Search Ads',
        'Paid:Video:AppOnBoard')
)"""

CONFORMED_COHORTS_CTE = KEPT_COHORTS_CTE + """,
filled_cohorts AS (
    SELECT date, os,
           coalesce(tracker, '0') AS tracker, coalesce(network, '0') AS network,
           coalesce(campaign, '0') AS campaign, coalesce(adgroup, '0') AS adgroup,
           coalesce(creative, '0') AS creative, coalesce(country, '0') AS country,
           coalesce(days_after_install, 0) AS days_after_install,
           coalesce(cohort_size, 0) AS cohort_size, coalesce(paying_users, 0) AS paying_users,
           coalesce(sessions, 0) AS sessions, coalesce(revenue, 0) AS revenue,
           coalesce(revenue_total, 0) AS revenue_total, coalesce(time_spent, 0) AS time_spent,
           coalesce(lifetime_value, 0) AS lifetime_value,
           coalesce(retained_users, 0) AS retained_users,
           coalesce(paying_user_size, 0) AS paying_user_size
    FROM kept_cohorts
),
conformed_cohorts AS (
    SELECT date, os, tracker, network, campaign,
           CASE
             WHEN network = 'Paid:Video:Vungle' AND contains(campaign, 'Forge of Empires')
               THEN CASE WHEN contains(campaign, '_')
                         THEN left(campaign, length(campaign) - strpos(reverse(campaign), '_'))
                         ELSE campaign END
             WHEN network = 'Paid:Video:Vungle' THEN split_part(campaign, '_', 1)
             WHEN network = 'Paid:Video:AdColony' AND os = 'iOS'
               THEN 'Game of Thrones: Conquest iOS  ' || campaign
             WHEN network = 'Paid:Video:AdColony' AND os = 'android'
               THEN 'Game of Thrones: Conquest Android ' || campaign
             ELSE campaign
           END AS campaign_uni,
           adgroup, creative, country, days_after_install,
           CAST(round(days_after_install / 7.0) AS BIGINT) AS weeks_after_install,
           cohort_size, paying_users, sessions, revenue, revenue_total, time_spent,
           lifetime_value, retained_users, paying_user_size
    FROM filled_cohorts
)"""

CONFORMED_SPEND_CTE = """
conformed_spend AS (
    SELECT try_strptime(s.date, '%Y-%m-%d')::DATE AS date, s.source,
           CASE s.source WHEN 'Vungle' THEN 'Paid:Video:Vungle'
                         WHEN 'Unity Ads' THEN 'Paid:Video:Unity'
                         WHEN 'AdColony' THEN 'Paid:Video:AdColony'
                         WHEN 'SupersonicAds' THEN 'Paid:Video:Supersonic'
                         WHEN 'AppLovin' THEN 'Paid:Video:AppLovin'
                         WHEN 'TapJoy' THEN 'Paid:Video:TapJoy' END AS network,
           replace(s.os, 'A', 'a') AS os, s.country AS country_full, m.country_code,
           s.campaign, s.campaign AS campaign_uni, s.cost, s.impressions, s.clicks, s.installs,
           s.ecpi, s.ctr, s.cvr,
           """ + _ratio("s.cost", "s.installs") + """ AS spend_cpi
    FROM ad_spend s
    LEFT JOIN country_map m ON s.country IS NOT DISTINCT FROM m.country_name
)"""

JOINED_CTE = CONFORMED_COHORTS_CTE + "," + CONFORMED_SPEND_CTE + """,
joined AS (
    SELECT coalesce(c.date, s.date) AS date, coalesce(c.network, s.network) AS network,
           coalesce(c.os, s.os) AS os, coalesce(c.campaign_uni, s.campaign_uni) AS campaign_uni,
           c.country, s.country_code, c.tracker, c.campaign AS cohort_campaign, c.adgroup,
           c.creative, c.days_after_install, c.weeks_after_install, c.cohort_size,
           c.paying_users, c.sessions, c.revenue, c.revenue_total, c.time_spent,
           c.lifetime_value, c.retained_users, c.paying_user_size, s.source, s.country_full,
           s.campaign AS spend_campaign, s.cost, s.impressions, s.clicks, s.installs, s.ecpi,
           s.ctr, s.cvr, s.spend_cpi,
           c.os IS NOT NULL AS has_cohort, s.source IS NOT NULL OR s.os IS NOT NULL AS has_spend
    FROM conformed_cohorts c
    FULL OUTER JOIN conformed_spend s
      ON c.date = s.date AND c.network = s.network AND c.os = s.os
     AND c.campaign_uni = s.campaign_uni AND c.country = s.country_code
)"""

MEASURED_CTE = JOINED_CTE + """,
counted AS (
    SELECT *,
           CASE WHEN days_after_install = 0 THEN cohort_size ELSE 0 END AS cohort_day_0,
           CASE WHEN days_after_install = 3 THEN cohort_size ELSE 0 END AS cohort_day_3,
           CASE WHEN days_after_install = 7 THEN cohort_size ELSE 0 END AS cohort_day_7,
           CASE WHEN days_after_install = 0 THEN retained_users ELSE 0 END AS retained_users_0,
           CASE WHEN days_after_install = 3 THEN retained_users ELSE 0 END AS retained_users_3,
           CASE WHEN days_after_install = 7 THEN retained_users ELSE 0 END AS retained_users_7,
           CASE WHEN days_after_install = 0 THEN paying_user_size ELSE 0 END AS paying_user_size_0,
           CASE WHEN days_after_install = 3 THEN paying_user_size ELSE 0 END AS paying_user_size_3,
           CASE WHEN days_after_install = 7 THEN paying_user_size ELSE 0 END AS paying_user_size_7,
           CASE WHEN days_after_install <= 1 THEN revenue * 0.7e0 ELSE 0e0 END AS d1_net_revenue,
           CASE WHEN days_after_install <= 3 THEN revenue * 0.7e0 ELSE 0e0 END AS d3_net_revenue,
           CASE WHEN days_after_install <= 7 THEN revenue * 0.7e0 ELSE 0e0 END AS d7_net_revenue
    FROM joined
),
measured AS (
    SELECT *,
           """ + _ratio("d1_net_revenue", "cohort_day_0") + """ AS d1_arpu,
           """ + _ratio("d3_net_revenue", "cohort_day_3") + """ AS d3_arpu,
           """ + _ratio("d7_net_revenue", "cohort_day_7") + """ AS d7_arpu,
           (""" + _ratio("d7_net_revenue", "cohort_day_7") + """) / 0.08e0 AS d180_arpu
    FROM counted
)"""

DECIDED_CTE = MEASURED_CTE + """,
flagged AS (
    SELECT *,
           CASE WHEN cohort_size > 50 AND d7_arpu = 0 THEN 0 ELSE 1 END AS purchase,
           CASE WHEN cohort_size > 100 AND d180_arpu < spend_cpi * 0.75e0 THEN 0 ELSE 1 END
             AS above_75_bid,
           CASE WHEN cohort_size > 100 AND d180_arpu >= spend_cpi * 1.25e0 THEN 1 ELSE 0 END
             AS above_125_bid
    FROM measured
),
decided AS (
    SELECT *,
           CASE WHEN purchase = 0 OR above_75_bid = 0 THEN 'Pause' ELSE 'Live' END AS status,
           CASE WHEN purchase = 1 OR above_125_bid = 1 THEN 1 ELSE 0 END AS greylist,
           CASE WHEN purchase = 0 OR above_75_bid = 0 THEN 'Blacklist'
                WHEN cohort_size < 50 THEN 'RON'
                WHEN purchase = 1 OR above_125_bid = 1 THEN 'Greylist'
                ELSE 'RON' END AS bucket
    FROM flagged
)"""


def _report_select(keys: str) -> str:
    return f"""
    SELECT {keys},
           max(cost) AS cost, max(impressions) AS impressions, max(clicks) AS clicks,
           max(installs) AS installs, avg({_fin('ecpi')}) AS ecpi,
           avg({_fin('d1_arpu')}) AS d1_arpu, avg({_fin('d3_arpu')}) AS d3_arpu,
           avg({_fin('d7_arpu')}) AS d7_arpu, avg({_fin('d180_arpu')}) AS d180_arpu,
           sum(retained_users_0)::BIGINT AS retained_users_0,
           sum(retained_users_3)::BIGINT AS retained_users_3,
           sum(retained_users_7)::BIGINT AS retained_users_7,
           sum(cohort_day_0)::BIGINT AS cohort_day_0, sum(cohort_day_3)::BIGINT AS cohort_day_3,
           sum(cohort_day_7)::BIGINT AS cohort_day_7,
           sum(d1_net_revenue) AS d1_net_revenue, sum(d3_net_revenue) AS d3_net_revenue,
           sum(d7_net_revenue) AS d7_net_revenue,
           sum(paying_user_size_0)::BIGINT AS paying_user_size_0,
           sum(paying_user_size_3)::BIGINT AS paying_user_size_3,
           sum(paying_user_size_7)::BIGINT AS paying_user_size_7,
           max({_fin('revenue_total')}) AS revenue_total, max(days_after_install) AS days_after_install,
           avg({_fin('ctr')}) AS ctr, avg({_fin('cvr')}) AS cvr,
           avg({_fin('lifetime_value')}) AS lifetime_value, max(cohort_size) AS cohort_size
    FROM measured
    WHERE {' AND '.join(k.strip() + ' IS NOT NULL' for k in keys.split(','))}
    GROUP BY {keys}"""


CAMPAIGN_REPORT_CTE = MEASURED_CTE + """,
campaign_agg AS (""" + _report_select("date, network, os, country, campaign_uni") + """
),
campaign_report AS (
    SELECT *, """ + _ratio("cost", "cohort_day_0") + """ AS average_cpi,
           """ + _ratio("cost", "installs") + """ AS average_ecpi_check
    FROM campaign_agg
)"""

PUBLISHER_REPORT_CTE = MEASURED_CTE + """,
publisher_agg AS (""" + _report_select("date, network, os, country, campaign_uni, adgroup") + """
),
publisher_report AS (
    SELECT *, """ + _ratio("cost", "cohort_day_0") + """ AS average_cpi
    FROM publisher_agg
)"""

COHORT_CONFORM_SQL = "WITH " + CONFORMED_COHORTS_CTE + "\nSELECT * FROM conformed_cohorts"

SPEND_CONFORM_SQL = "WITH " + CONFORMED_SPEND_CTE + "\nSELECT * FROM conformed_spend"

COHORT_SPEND_JOIN_SQL = (
    "WITH " + JOINED_CTE + "\nSELECT * EXCLUDE (has_cohort, has_spend) FROM joined"
)

COHORT_MEASURES_SQL = "WITH " + MEASURED_CTE + """
SELECT date, network, os, country, campaign_uni, adgroup, tracker, days_after_install,
       cohort_size, cost, installs, spend_cpi, cohort_day_0, cohort_day_3, cohort_day_7,
       retained_users_0, retained_users_3, retained_users_7, paying_user_size_0,
       paying_user_size_3, paying_user_size_7, d1_net_revenue, d3_net_revenue, d7_net_revenue,
       d1_arpu, d3_arpu, d7_arpu, d180_arpu
FROM measured"""

COHORT_DECISIONS_SQL = "WITH " + DECIDED_CTE + """
SELECT date, network, os, country, campaign_uni, adgroup, tracker, days_after_install,
       cohort_size, purchase::INTEGER AS purchase, above_75_bid::INTEGER AS above_75_bid,
       above_125_bid::INTEGER AS above_125_bid, status, greylist::INTEGER AS greylist, bucket
FROM decided"""

CAMPAIGN_REPORT_SQL = "WITH " + CAMPAIGN_REPORT_CTE + "\nSELECT * FROM campaign_report"

PUBLISHER_REPORT_SQL = "WITH " + PUBLISHER_REPORT_CTE + "\nSELECT * FROM publisher_report"

INSTALL_DATE_RANGE_SQL = "WITH " + KEPT_COHORTS_CTE + """
SELECT min(date) AS date_start, max(date) AS date_end FROM kept_cohorts"""

# --- views of the campaign and publisher reports ------------------------------

_CR = "WITH " + CAMPAIGN_REPORT_CTE + "\n"
_PR = "WITH " + PUBLISHER_REPORT_CTE + "\n"

ALL_VIDEO_CHANNELS_REPORT_SQL = _CR + """
SELECT date, network, os, country, campaign_uni, coalesce(cost, 0) AS cost,
       coalesce(installs, 0) AS installs, coalesce(d1_arpu, 0) AS d1_arpu,
       coalesce(d3_arpu, 0) AS d3_arpu, coalesce(d7_arpu, 0) AS d7_arpu,
       coalesce(d180_arpu, 0) AS d180_arpu, cohort_day_0, cohort_day_3, cohort_day_7,
       d1_net_revenue, d3_net_revenue, d7_net_revenue, coalesce(average_cpi, 0) AS average_cpi,
       coalesce(average_ecpi_check, 0) AS average_ecpi_check
FROM campaign_report
WHERE network IN ('Paid:Video:Vungle', 'Paid:Video:Unity', 'Paid:Video:AdColony',
                  'Paid:Video:Supersonic')"""

NETWORK_SLICE_REPORT_SQL = _CR + """
SELECT date, network, os, country, campaign_uni, cost, installs, cohort_day_0, cohort_day_7,
       d7_net_revenue, d7_arpu, d180_arpu, average_cpi, average_ecpi_check
FROM campaign_report WHERE network = 'Paid:Video:Vungle'"""

CAMPAIGN_SUMMARY_SQL = _CR + """
SELECT os, network, campaign_uni, country,
       coalesce(sum(cost), 0) AS cost, coalesce(sum(impressions), 0)::BIGINT AS impressions,
       coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(installs), 0)::BIGINT AS installs,
       coalesce(sum(revenue_total), 0) AS revenue_total,
       sum(retained_users_0)::BIGINT AS retained_users_0, sum(retained_users_3)::BIGINT AS retained_users_3,
       sum(retained_users_7)::BIGINT AS retained_users_7, sum(d1_net_revenue) AS d1_net_revenue,
       sum(d3_net_revenue) AS d3_net_revenue, sum(d7_net_revenue) AS d7_net_revenue,
       sum(paying_user_size_0)::BIGINT AS paying_user_size_0,
       sum(paying_user_size_3)::BIGINT AS paying_user_size_3,
       sum(paying_user_size_7)::BIGINT AS paying_user_size_7
FROM campaign_report GROUP BY os, network, campaign_uni, country"""

CAMPAIGN_REPORT_FOR_PERIOD_SQL = _CR + """
SELECT * FROM campaign_report WHERE date BETWEEN DATE '2018-07-14' AND DATE '2018-07-21'"""

CAMPAIGN_REPORT_ORDERED_SQL = _CR + """
SELECT row_number() OVER (ORDER BY date, network, os, country, campaign_uni)::BIGINT AS position,
       date, network, os, country, campaign_uni, cost, cohort_day_0, d7_net_revenue, d7_arpu,
       average_cpi
FROM campaign_report"""

INSTALL_COUNT_RECONCILIATION_SQL = _CR + """
SELECT date, network, sum(installs)::BIGINT AS spend_installs,
       sum(cohort_day_0)::BIGINT AS tracker_installs, sum(cost) AS cost,
       """ + _ratio("sum(cohort_day_0) - sum(installs)", "sum(installs)") + """ AS gap
FROM campaign_report GROUP BY date, network"""

ROAS_BY_CAMPAIGN_SQL = _CR + """
SELECT network, os, campaign_uni, sum(cost) AS cost, sum(cohort_day_0)::BIGINT AS installs,
       sum(d7_net_revenue) AS d7_net_revenue,
       """ + _ratio("sum(d7_net_revenue)", "sum(cost)") + """ AS d7_roas,
       """ + _ratio("sum(cost)", "sum(cohort_day_0)") + """ AS cpi
FROM campaign_report GROUP BY network, os, campaign_uni"""

COUNTRY_PERFORMANCE_SQL = _CR + """
SELECT country, sum(cost) AS cost, sum(cohort_day_0)::BIGINT AS installs,
       sum(d7_net_revenue) AS d7_net_revenue,
       """ + _ratio("sum(d7_net_revenue)", "sum(cost)") + """ AS d7_roas,
       """ + _ratio("sum(cost)", "sum(cohort_day_0)") + """ AS cpi
FROM campaign_report GROUP BY country"""

NETWORK_DAILY_SUMMARY_SQL = _CR + """
SELECT date, network, count(*)::BIGINT AS campaigns, sum(cost) AS cost,
       sum(cohort_day_0)::BIGINT AS installs, sum(d7_net_revenue) AS d7_net_revenue,
       """ + _ratio("sum(cost)", "sum(cohort_day_0)") + """ AS cpi
FROM campaign_report GROUP BY date, network"""

ROLLING_7DAY_CPI_SQL = NETWORK_DAILY_SUMMARY_SQL.replace(_CR, _CR.rstrip() + """,
daily AS (""", 1) + """)
SELECT d.date, d.network, count(*)::BIGINT AS days, sum(p.cost) AS cost_7d,
       sum(p.installs)::BIGINT AS installs_7d, sum(p.d7_net_revenue) AS d7_net_revenue_7d,
       """ + _ratio("sum(p.cost)", "sum(p.installs)") + """ AS cpi_7d
FROM daily d JOIN daily p
  ON p.network IS NOT DISTINCT FROM d.network AND p.date BETWEEN d.date - 6 AND d.date
GROUP BY d.date, d.network"""

PROJECTED_LTV_BY_CAMPAIGN_SQL = _CR + """,
g AS (SELECT network, os, campaign_uni, sum(cost) AS cost, sum(cohort_day_0)::BIGINT AS installs,
             sum(cohort_day_7)::BIGINT AS d7_installs, sum(d7_net_revenue) AS d7_net_revenue
      FROM campaign_report GROUP BY network, os, campaign_uni),
r AS (SELECT *, """ + _ratio("d7_net_revenue", "d7_installs") + """ AS d7_arpu,
             """ + _ratio("cost", "installs") + """ AS cpi FROM g)
SELECT network, os, campaign_uni, cost, installs, d7_installs, d7_net_revenue, d7_arpu,
       d7_arpu / 0.08e0 AS d180_arpu, cpi,
       CASE WHEN isfinite(d7_arpu / 0.08e0) AND isfinite(cpi) THEN d7_arpu / 0.08e0 - cpi END AS margin
FROM r"""

NETWORK_WEEK_OVER_WEEK_SQL = _CR + """,
w AS (SELECT date_trunc('week', date)::DATE AS week_start, network, sum(cost) AS cost,
             sum(cohort_day_0)::BIGINT AS installs, sum(d7_net_revenue) AS d7_net_revenue
      FROM campaign_report GROUP BY 1, 2)
SELECT w.week_start, w.network, w.cost, w.installs, w.d7_net_revenue, p.cost AS prev_cost,
       p.installs AS prev_installs, p.d7_net_revenue AS prev_d7_net_revenue,
       CASE WHEN p.week_start IS NOT NULL THEN """ + _ratio("w.cost - p.cost", "p.cost") + """ END
         AS cost_change,
       CASE WHEN p.week_start IS NOT NULL THEN """ + _ratio("w.installs - p.installs", "p.installs") + """ END
         AS installs_change
FROM w LEFT JOIN w p ON p.network IS NOT DISTINCT FROM w.network AND p.week_start = w.week_start - 7"""

PLATFORM_COMPARISON_SQL = _CR + """,
g AS (SELECT network, country,
             coalesce(sum(cohort_day_0) FILTER (WHERE os = 'iOS'), 0)::BIGINT AS ios_installs,
             sum(cost) FILTER (WHERE os = 'iOS') AS ios_cost,
             coalesce(sum(d7_net_revenue) FILTER (WHERE os = 'iOS'), 0) AS ios_d7_net_revenue,
             coalesce(sum(cohort_day_0) FILTER (WHERE os = 'android'), 0)::BIGINT AS android_installs,
             sum(cost) FILTER (WHERE os = 'android') AS android_cost,
             coalesce(sum(d7_net_revenue) FILTER (WHERE os = 'android'), 0) AS android_d7_net_revenue
      FROM campaign_report WHERE os IN ('iOS', 'android') GROUP BY network, country)
SELECT network, country, ios_installs, ios_cost, ios_d7_net_revenue,
       """ + _ratio("ios_cost", "ios_installs") + """ AS ios_cpi,
       android_installs, android_cost, android_d7_net_revenue,
       """ + _ratio("android_cost", "android_installs") + """ AS android_cpi
FROM g"""

TOP_PUBLISHERS_BY_REVENUE_SQL = _PR + """,
g AS (SELECT network, adgroup, sum(d7_net_revenue) AS d7_net_revenue,
             sum(cohort_day_0)::BIGINT AS installs
      FROM publisher_report GROUP BY network, adgroup),
r AS (SELECT *, row_number() OVER (PARTITION BY network ORDER BY d7_net_revenue DESC, adgroup)
                 ::INTEGER AS rank FROM g)
SELECT network, rank, adgroup, d7_net_revenue, installs FROM r WHERE rank <= 10"""

CREATIVE_REPORT_SQL = "WITH " + MEASURED_CTE + """
SELECT date, network, os, country, campaign_uni, creative, max(cost) AS cost,
       sum(cohort_day_0)::BIGINT AS cohort_day_0, sum(cohort_day_7)::BIGINT AS cohort_day_7,
       sum(d7_net_revenue) AS d7_net_revenue, avg(""" + _fin("d7_arpu") + """) AS d7_arpu,
       """ + _ratio("max(cost)", "sum(cohort_day_0)") + """ AS average_cpi
FROM measured
WHERE date IS NOT NULL AND network IS NOT NULL AND os IS NOT NULL AND country IS NOT NULL
  AND campaign_uni IS NOT NULL AND creative IS NOT NULL
GROUP BY date, network, os, country, campaign_uni, creative"""

# --- joined, measured and decided rows -----------------------------------------

INFINITE_ARPU_ROWS_SQL = "WITH " + MEASURED_CTE + """
SELECT network, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE isinf(d1_arpu))::BIGINT AS inf_d1,
       count(*) FILTER (WHERE isinf(d3_arpu))::BIGINT AS inf_d3,
       count(*) FILTER (WHERE isinf(d7_arpu))::BIGINT AS inf_d7,
       count(*) FILTER (WHERE d7_arpu = '-inf'::DOUBLE)::BIGINT AS neg_inf_d7
FROM measured GROUP BY network"""

UNMATCHED_COHORT_CELLS_SQL = "WITH " + MEASURED_CTE + """
SELECT network, count(*)::BIGINT AS rows, sum(cohort_day_0)::BIGINT AS cohort_day_0,
       sum(d7_net_revenue) AS d7_net_revenue
FROM measured WHERE has_cohort AND NOT has_spend GROUP BY network"""

UNMATCHED_SPEND_SQL = "WITH " + JOINED_CTE + """
SELECT source,
       CASE WHEN network IS NULL THEN 'unmapped_source'
            WHEN country_code IS NULL THEN 'unmapped_country'
            WHEN date IS NULL THEN 'bad_date' ELSE 'no_cohort' END AS reason,
       count(*)::BIGINT AS rows, sum(cost) AS cost, sum(installs)::BIGINT AS installs
FROM joined WHERE NOT has_cohort GROUP BY 1, 2"""

# Spend rows with positive cost and zero or missing installs, per network and OS.
SPEND_WITHOUT_INSTALLS_SQL = "WITH " + CONFORMED_SPEND_CTE + """
SELECT network, os, count(*)::BIGINT AS spend_rows,
       count(*) FILTER (WHERE cost > 0 AND coalesce(installs, 0) = 0)::BIGINT AS rows_without_installs,
       coalesce(sum(cost) FILTER (WHERE cost > 0 AND coalesce(installs, 0) = 0), 0e0) AS cost_without_installs,
       sum(cost) AS cost,
       CASE WHEN sum(cost) > 0 THEN
            coalesce(sum(cost) FILTER (WHERE cost > 0 AND coalesce(installs, 0) = 0), 0e0) / sum(cost)
       END AS share_of_cost
FROM conformed_spend GROUP BY network, os"""

BUCKET_SUMMARY_SQL = "WITH " + DECIDED_CTE + """
SELECT network, bucket, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE status = 'Pause')::BIGINT AS paused_rows,
       count(*) FILTER (WHERE cohort_size > 100)::BIGINT AS size_over_100
FROM decided GROUP BY network, bucket"""

PUBLISHER_PAUSE_LIST_SQL = "WITH " + DECIDED_CTE + """
SELECT network, os, country, campaign_uni, adgroup, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE bucket = 'Blacklist')::BIGINT AS blacklist_rows,
       count(*) FILTER (WHERE purchase = 0)::BIGINT AS no_purchase_rows,
       count(*) FILTER (WHERE above_75_bid = 0)::BIGINT AS below_bid_rows,
       max(cohort_size) AS max_cohort_size
FROM decided GROUP BY network, os, country, campaign_uni, adgroup
HAVING count(*) FILTER (WHERE bucket = 'Blacklist') > 0"""

BID_HEADROOM_LIST_SQL = "WITH " + DECIDED_CTE + """
SELECT network, os, country, campaign_uni, adgroup, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE above_125_bid = 1)::BIGINT AS headroom_rows,
       max(cohort_size) FILTER (WHERE above_125_bid = 1) AS max_cohort_size
FROM decided GROUP BY network, os, country, campaign_uni, adgroup
HAVING count(*) FILTER (WHERE above_125_bid = 1) > 0"""

PAUSE_CHANGES_BY_WEEK_SQL = "WITH " + DECIDED_CTE + """,
cells AS (SELECT date_trunc('week', date)::DATE AS week_start, network, os, country, campaign_uni,
                 adgroup, max(CASE WHEN bucket = 'Blacklist' THEN 1 ELSE 0 END) AS paused
          FROM decided
          WHERE date IS NOT NULL AND network IS NOT NULL AND os IS NOT NULL AND country IS NOT NULL
            AND campaign_uni IS NOT NULL AND adgroup IS NOT NULL
          GROUP BY 1, 2, 3, 4, 5, 6)
SELECT c.week_start, c.network, count(*)::BIGINT AS active_cells,
       count(*) FILTER (WHERE c.paused = 1)::BIGINT AS paused_cells,
       count(*) FILTER (WHERE c.paused = 1 AND p.paused = 0)::BIGINT AS newly_paused,
       count(*) FILTER (WHERE c.paused = 0 AND p.paused = 1)::BIGINT AS resumed
FROM cells c LEFT JOIN cells p
  ON p.week_start = c.week_start - 7 AND p.network = c.network AND p.os = c.os
 AND p.country = c.country AND p.campaign_uni = c.campaign_uni AND p.adgroup = c.adgroup
GROUP BY c.week_start, c.network"""

PAYBACK_DAY_SQL = "WITH " + JOINED_CTE + """,
ages AS (SELECT date, network, os, country, campaign_uni, days_after_install,
                sum(coalesce(revenue, 0)) AS rev, max(cost) AS cost
         FROM joined
         WHERE has_cohort AND date IS NOT NULL AND network IS NOT NULL AND os IS NOT NULL
           AND country IS NOT NULL AND campaign_uni IS NOT NULL
         GROUP BY 1, 2, 3, 4, 5, 6),
run AS (SELECT *, 0.7e0 * sum(rev) OVER (PARTITION BY date, network, os, country, campaign_uni
                                          ORDER BY days_after_install) AS net,
               max(cost) OVER (PARTITION BY date, network, os, country, campaign_uni) AS cell_cost
        FROM ages)
SELECT date, network, os, country, campaign_uni, max(cell_cost) AS cost,
       max(days_after_install) AS max_age, arg_max(net, days_after_install) AS net_revenue_max_age,
       min(days_after_install) FILTER (WHERE cell_cost IS NOT NULL AND net >= cell_cost) AS payback_day
FROM run GROUP BY 1, 2, 3, 4, 5"""

# --- conformed cohort rows -------------------------------------------------------

_CC = "WITH " + CONFORMED_COHORTS_CTE + "\n"

WEEKLY_AGE_CURVE_SQL = _CC + """
SELECT network, weeks_after_install, count(*)::BIGINT AS rows,
       sum(retained_users)::BIGINT AS retained_users, sum(cohort_size)::BIGINT AS cohort_size,
       CASE WHEN sum(cohort_size) <> 0 THEN sum(retained_users) / sum(cohort_size) END AS retention
FROM conformed_cohorts GROUP BY 1, 2"""

RETENTION_CURVE_SQL = _CC + """
SELECT network, os, days_after_install, count(*)::BIGINT AS cohorts,
       sum(retained_users)::BIGINT AS retained_users, sum(cohort_size)::BIGINT AS cohort_size,
       CASE WHEN sum(cohort_size) <> 0 THEN sum(retained_users) / sum(cohort_size) END AS retention
FROM conformed_cohorts GROUP BY 1, 2, 3"""

CUMULATIVE_ARPU_CURVE_SQL = _CC + """
SELECT network, days_after_install, sum(cohort_size)::BIGINT AS cohort_size,
       0.7e0 * sum(revenue_total) AS net_revenue_total,
       CASE WHEN sum(cohort_size) <> 0 THEN 0.7e0 * sum(revenue_total) / sum(cohort_size) END
         AS cumulative_arpu
FROM conformed_cohorts GROUP BY 1, 2"""

PAYER_CONVERSION_D7_SQL = _CC + """
SELECT network, country, sum(paying_user_size)::BIGINT AS payers,
       sum(cohort_size)::BIGINT AS cohort_size,
       CASE WHEN sum(cohort_size) <> 0 THEN sum(paying_user_size) / sum(cohort_size) END AS conversion
FROM conformed_cohorts WHERE days_after_install = 7 GROUP BY 1, 2"""

ENGAGEMENT_BY_AGE_SQL = _CC + """
SELECT network, os, days_after_install, sum(retained_users)::BIGINT AS retained_users,
       sum(sessions)::BIGINT AS sessions, sum(time_spent)::BIGINT AS time_spent,
       CASE WHEN sum(retained_users) <> 0 THEN sum(sessions) / sum(retained_users) END
         AS sessions_per_user,
       CASE WHEN sum(sessions) <> 0 THEN sum(time_spent) / sum(sessions) END AS seconds_per_session
FROM conformed_cohorts GROUP BY 1, 2, 3"""

TRACKER_REPORT_SQL = _CC + """
SELECT os, tracker, min(date) AS first_date, max(date) AS last_date, count(*)::BIGINT AS rows,
       sum(CASE WHEN days_after_install = 0 THEN cohort_size ELSE 0 END)::BIGINT AS installs,
       0.7e0 * sum(CASE WHEN days_after_install <= 7 THEN revenue ELSE 0 END) AS d7_net_revenue
FROM conformed_cohorts GROUP BY 1, 2"""

COHORT_SIZE_HISTOGRAM_SQL = _CC + """
SELECT network,
       CASE WHEN cohort_size = 0 THEN '0' WHEN cohort_size BETWEEN 1 AND 49 THEN '1-49'
            WHEN cohort_size = 50 THEN '50' WHEN cohort_size BETWEEN 51 AND 100 THEN '51-100'
            WHEN cohort_size >= 101 THEN '101+' END AS size_band,
       count(*)::BIGINT AS cohorts, sum(cohort_size)::BIGINT AS installs, sum(revenue) AS revenue
FROM conformed_cohorts WHERE days_after_install = 0 GROUP BY 1, 2"""

RETENTION_MATRIX_SQL = _CC + """
SELECT date_trunc('week', date)::DATE AS week_start, network,
       sum(CASE WHEN days_after_install = 0 THEN cohort_size ELSE 0 END)::BIGINT AS installs,
""" + ",\n".join(
    f"""       CASE WHEN sum(cohort_size) FILTER (WHERE days_after_install = {n}) <> 0
            THEN sum(retained_users) FILTER (WHERE days_after_install = {n})
                 / sum(cohort_size) FILTER (WHERE days_after_install = {n}) END AS ret_d{n}"""
    for n in (1, 3, 7, 14, 30)
) + """
FROM conformed_cohorts WHERE date IS NOT NULL GROUP BY 1, 2"""

NETWORK_CHECK_SQL = "WITH " + KEPT_COHORTS_CTE + """
SELECT network, count(*)::BIGINT AS rows,
       row_number() OVER (ORDER BY network NULLS FIRST)::INTEGER AS position
FROM kept_cohorts GROUP BY network"""

DISTINCT_KEY_COUNTS_SQL = "WITH " + JOINED_CTE + """
SELECT (SELECT count(DISTINCT network) FROM kept_cohorts)::BIGINT AS networks,
       (SELECT count(DISTINCT campaign_uni) FROM joined)::BIGINT AS campaigns"""

CAMPAIGN_KEY_LISTS_SQL = "WITH " + CONFORMED_COHORTS_CTE + "," + CONFORMED_SPEND_CTE + """
SELECT 'cohort' AS side, network, campaign_uni, NULL::DOUBLE AS cost FROM conformed_cohorts
UNION ALL
SELECT 'spend' AS side, network, campaign_uni, cost FROM conformed_spend"""

CAMPAIGN_MATCH_CHECK_SQL = "WITH k AS (" + CAMPAIGN_KEY_LISTS_SQL.replace("\n", "\n    ") + """
)
SELECT network, campaign_uni, count(*) FILTER (WHERE side = 'cohort')::BIGINT AS cohort_rows,
       count(*) FILTER (WHERE side = 'spend')::BIGINT AS spend_rows,
       coalesce(sum(cost) FILTER (WHERE side = 'spend'), 0) AS spend_cost,
       count(*) FILTER (WHERE side = 'cohort') > 0 AND count(*) FILTER (WHERE side = 'spend') > 0
         AS in_both
FROM k GROUP BY network, campaign_uni"""

DISTINCT_KEY_VALUES_SQL = "WITH " + CONFORMED_COHORTS_CTE + """
SELECT 'cohort_network' AS list, network AS value, count(*)::BIGINT AS rows
FROM kept_cohorts GROUP BY network
UNION ALL SELECT 'spend_source', source, count(*)::BIGINT FROM ad_spend GROUP BY source
UNION ALL SELECT 'cohort_campaign', campaign_uni, count(*)::BIGINT FROM conformed_cohorts GROUP BY campaign_uni
UNION ALL SELECT 'spend_campaign', campaign, count(*)::BIGINT FROM ad_spend GROUP BY campaign"""

# --- validated loads, current tables and export audits --------------------------

VALID_COHORTS_CTE = """
raw_cohorts AS (
    SELECT 'iOS' AS os, date, tracker, network, campaign, adgroup, creative, days_after_install,
           cohort_size, paying_users, sessions, revenue, revenue_total, time_spent,
           lifetime_value, country, retained_users, paying_user_size, exported_at
    FROM cohort_ios
    UNION ALL
    SELECT 'android', date, tracker, network, campaign, adgroup, creative, days_after_install,
           cohort_size, paying_users, sessions, revenue, revenue_total, time_spent,
           lifetime_value, country, retained_users, paying_user_size, exported_at
    FROM cohort_android
),
tagged_cohorts AS (
    SELECT *, try_strptime(date, '%Y-%m-%d')::DATE AS parsed,
           CASE WHEN try_strptime(date, '%Y-%m-%d') IS NULL THEN 'bad_date'
                WHEN days_after_install IS NULL THEN 'missing_age'
                WHEN days_after_install < 0 OR cohort_size < 0 THEN 'negative_value' END AS reason
    FROM raw_cohorts
),
valid_cohorts AS (
    SELECT os, parsed AS date, tracker, network, campaign, adgroup, creative, country,
           days_after_install, cohort_size, paying_users, sessions, revenue, revenue_total,
           time_spent, lifetime_value, retained_users, paying_user_size, exported_at
    FROM tagged_cohorts WHERE reason IS NULL
)"""

VALID_SPEND_CTE = """
tagged_spend AS (
    SELECT *, try_strptime(date, '%Y-%m-%d')::DATE AS parsed,
           CASE WHEN try_strptime(date, '%Y-%m-%d') IS NULL THEN 'bad_date'
                WHEN cost < 0 OR installs < 0 THEN 'negative_value' END AS reason
    FROM ad_spend
),
valid_spend AS (
    SELECT parsed AS date, source, os, country, campaign, cost, impressions, clicks, installs,
           ecpi, ctr, cvr, exported_at
    FROM tagged_spend WHERE reason IS NULL
)"""

COHORT_EXPORT_LOAD_SQL = "WITH " + VALID_COHORTS_CTE + "\nSELECT * FROM valid_cohorts"

COHORT_EXPORT_QUARANTINE_SQL = "WITH " + VALID_COHORTS_CTE + """
SELECT os, date AS date_text, tracker, network, country, days_after_install, cohort_size,
       exported_at, reason
FROM tagged_cohorts WHERE reason IS NOT NULL"""

SPEND_EXPORT_LOAD_SQL = "WITH " + VALID_SPEND_CTE + "\nSELECT * FROM valid_spend"

SPEND_EXPORT_QUARANTINE_SQL = "WITH " + VALID_SPEND_CTE + """
SELECT date AS date_text, source, os, country, campaign, cost, installs, exported_at, reason
FROM tagged_spend WHERE reason IS NOT NULL"""

LATEST_CTE = VALID_COHORTS_CTE + "," + VALID_SPEND_CTE + """,
latest_cohorts AS (
    SELECT os, tracker, date, country, days_after_install, network, campaign, adgroup, creative,
           cohort_size, paying_users, sessions, revenue, revenue_total, time_spent,
           lifetime_value, retained_users, paying_user_size, exported_at
    FROM (SELECT *, row_number() OVER (PARTITION BY os, tracker, date, country, days_after_install
                                       ORDER BY exported_at DESC) AS rn
          FROM valid_cohorts) WHERE rn = 1
),
latest_spend AS (
    SELECT date, source, os, country, campaign, cost, impressions, clicks, installs, ecpi, ctr,
           cvr, exported_at
    FROM (SELECT *, row_number() OVER (PARTITION BY date, source, os, country, campaign
                                       ORDER BY exported_at DESC) AS rn
          FROM valid_spend) WHERE rn = 1
)"""

COHORT_LATEST_UPSERT_SQL = "WITH " + LATEST_CTE + "\nSELECT * FROM latest_cohorts"

SPEND_LATEST_UPSERT_SQL = "WITH " + LATEST_CTE + "\nSELECT * FROM latest_spend"

LATE_COHORT_ROWS_SQL = "WITH " + VALID_COHORTS_CTE + """,
d AS (SELECT *, epoch_us(exported_at)
              - (epoch_us(date::TIMESTAMP) + days_after_install * 86400000000) AS delay
      FROM valid_cohorts)
SELECT date, network, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE delay > 48 * 3600000000)::BIGINT AS late_rows,
       floor(max(delay) / 3600000000)::BIGINT AS max_delay_hours
FROM d GROUP BY date, network"""

RESTATED_COHORT_ROWS_SQL = "WITH " + VALID_COHORTS_CTE + """
SELECT os, tracker, date, country, days_after_install, count(DISTINCT exported_at)::BIGINT AS versions,
       min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at,
       arg_min_null(revenue, exported_at) AS first_revenue,
       arg_max_null(revenue, exported_at) AS last_revenue
FROM valid_cohorts GROUP BY os, tracker, date, country, days_after_install
HAVING count(DISTINCT exported_at) >= 2"""

REFUND_AUDIT_SQL = "WITH " + VALID_COHORTS_CTE + """,
g AS (SELECT date, network, count(*) FILTER (WHERE revenue < 0)::BIGINT AS refund_rows,
             sum(-revenue) FILTER (WHERE revenue < 0) AS refunded,
             coalesce(sum(revenue) FILTER (WHERE revenue >= 0), 0) AS gross_revenue
      FROM valid_cohorts GROUP BY date, network)
SELECT *, refunded / (gross_revenue + refunded) AS refund_share FROM g WHERE refund_rows > 0"""

DUPLICATE_SPEND_KEYS_SQL = """
WITH whole AS (SELECT date, source, os, country, campaign, count(*) AS n
               FROM (SELECT DISTINCT * FROM ad_spend) GROUP BY ALL)
SELECT s.date, s.source, s.os, s.country, s.campaign, count(*)::BIGINT AS rows,
       count(DISTINCT s.cost)::BIGINT AS distinct_costs, min(s.cost) AS min_cost,
       max(s.cost) AS max_cost, (count(*) - any_value(w.n))::BIGINT AS exact_repeats
FROM ad_spend s JOIN whole w
  ON w.date IS NOT DISTINCT FROM s.date AND w.source IS NOT DISTINCT FROM s.source
 AND w.os IS NOT DISTINCT FROM s.os AND w.country IS NOT DISTINCT FROM s.country
 AND w.campaign IS NOT DISTINCT FROM s.campaign
GROUP BY s.date, s.source, s.os, s.country, s.campaign HAVING count(*) >= 2"""

EXPORT_FRESHNESS_SQL = """
SELECT export, date_text, count(*)::BIGINT AS rows, min(exported_at) AS first_exported_at,
       max(exported_at) AS last_exported_at
FROM (SELECT 'cohort_ios' AS export, date AS date_text, exported_at FROM cohort_ios
      UNION ALL SELECT 'cohort_android', date, exported_at FROM cohort_android
      UNION ALL SELECT 'ad_spend', date, exported_at FROM ad_spend)
GROUP BY export, date_text"""

SPEND_SHARE_BY_WEEK_SQL = "WITH " + LATEST_CTE + """,
g AS (SELECT date_trunc('week', date)::DATE AS week_start,
             CASE source WHEN 'Vungle' THEN 'Paid:Video:Vungle' WHEN 'Unity Ads' THEN 'Paid:Video:Unity'
                         WHEN 'AdColony' THEN 'Paid:Video:AdColony'
                         WHEN 'SupersonicAds' THEN 'Paid:Video:Supersonic'
                         WHEN 'AppLovin' THEN 'Paid:Video:AppLovin'
                         WHEN 'TapJoy' THEN 'Paid:Video:TapJoy' END AS network,
             count(*)::BIGINT AS rows, sum(cost) AS cost
      FROM latest_spend GROUP BY 1, 2)
SELECT week_start, network, rows, cost, sum(cost) OVER (PARTITION BY week_start) AS week_cost,
       CASE WHEN sum(cost) OVER (PARTITION BY week_start) <> 0
            THEN cost / sum(cost) OVER (PARTITION BY week_start) END AS share
FROM g"""

SPEND_ANOMALIES_SQL = "WITH " + LATEST_CTE + """,
daily AS (SELECT date, source, campaign, sum(cost) AS cost FROM latest_spend
          WHERE cost IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT d.date, d.source, d.campaign, d.cost, count(b.cost)::BIGINT AS baseline_days,
             avg(b.cost) AS baseline_mean, stddev_samp(b.cost) AS baseline_std
      FROM daily d LEFT JOIN daily b
        ON b.source IS NOT DISTINCT FROM d.source AND b.campaign IS NOT DISTINCT FROM d.campaign
       AND b.date BETWEEN d.date - 14 AND d.date - 1
      GROUP BY 1, 2, 3, 4)
SELECT *, (cost - baseline_mean) / baseline_std AS z FROM s
WHERE baseline_days >= 7 AND baseline_std > 0 AND abs((cost - baseline_mean) / baseline_std) >= 3"""

COHORT_CONSISTENCY_VIOLATIONS_SQL = "WITH " + LATEST_CTE + """,
f AS (SELECT *,
             min(cohort_size) OVER c AS min_size, max(cohort_size) OVER c AS max_size,
             max(revenue_total) OVER (c ORDER BY days_after_install
                                      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_total,
             max(paying_user_size) OVER (c ORDER BY days_after_install
                                         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_payers
      FROM latest_cohorts WINDOW c AS (PARTITION BY os, tracker, date, country))
SELECT os, tracker, date, country, days_after_install, rule FROM (
    SELECT *, 'retained_above_size' AS rule FROM f WHERE retained_users > cohort_size
    UNION ALL SELECT *, 'payers_above_size' FROM f WHERE paying_user_size > cohort_size
    UNION ALL SELECT *, 'size_varies' FROM f WHERE min_size <> cohort_size OR max_size <> cohort_size
    UNION ALL SELECT *, 'total_decreases' FROM f WHERE prev_total > revenue_total
    UNION ALL SELECT *, 'payers_decrease' FROM f WHERE prev_payers > paying_user_size)"""

COUNTRY_MAP_CHECK_SQL = """
WITH m AS (SELECT * FROM country_map),
names AS (SELECT country_name, count(DISTINCT country_code)
                 + max(CASE WHEN country_code IS NULL THEN 1 ELSE 0 END) AS codes
          FROM m GROUP BY country_name),
codes AS (SELECT country_code, count(DISTINCT country_name)
                 + max(CASE WHEN country_name IS NULL THEN 1 ELSE 0 END) AS names
          FROM m WHERE country_code IS NOT NULL GROUP BY country_code)
SELECT m.country_name, m.country_code, 'blank_name' AS problem FROM m
WHERE m.country_name IS NULL OR trim(m.country_name) = ''
UNION ALL SELECT m.country_name, m.country_code, 'blank_code' FROM m
WHERE m.country_code IS NULL OR trim(m.country_code) = ''
UNION ALL SELECT m.country_name, m.country_code, 'name_mapped_twice' FROM m
JOIN names n ON n.country_name IS NOT DISTINCT FROM m.country_name WHERE n.codes > 1
UNION ALL SELECT m.country_name, m.country_code, 'code_shared' FROM m
JOIN codes c ON c.country_code = m.country_code WHERE c.names > 1"""

_KEPT_LATEST_CTE = LATEST_CTE + """,
kept_cohorts AS (
    SELECT date, tracker, network, campaign, adgroup, creative, days_after_install, cohort_size,
           paying_users, sessions, revenue, revenue_total, time_spent, lifetime_value, country, os,
           retained_users, paying_user_size
    FROM latest_cohorts
    WHERE network IS NULL OR network NOT IN (
        'Untrusted Devices', 'Organic', 'Off-Facebook Installs', 'Facebook Installs',
        'Instagram Installs', 'Facebook Messenger Installs', 'Owned:Web', 'Owned:HBO',
        'Earned:Social', 'Google Organic Search', 'Adwords UAC Installs', 'Apple Search Ads',
        'Paid:Video:AppOnBoard')
)"""


def _over_latest(cte: str) -> str:
    """The same steps over the current tables instead of the raw exports."""
    latest = cte.replace(KEPT_COHORTS_CTE, _KEPT_LATEST_CTE).replace("FROM ad_spend s", "FROM latest_spend s")
    return latest.replace("try_strptime(s.date, '%Y-%m-%d')::DATE AS date", "s.date AS date")


def as_of(sql: str, moment: str) -> str:
    """The same statement over what had been exported before a moment (UTC)."""
    for table in ("cohort_ios", "cohort_android", "ad_spend"):
        seen = f"FROM (SELECT * FROM {table} WHERE exported_at < '{moment}+00'::TIMESTAMPTZ) AS {table}"
        sql = sql.replace(f"FROM {table}\n", f"{seen}\n")
    return sql


LATEST_PIPELINE_CTE = _over_latest(MEASURED_CTE)
DECIDED_LATEST_CTE = _over_latest(DECIDED_CTE)

CAMPAIGN_REPORT_LATEST_SQL = "WITH " + LATEST_PIPELINE_CTE + """,
campaign_agg AS (""" + _report_select("date, network, os, country, campaign_uni") + """
)
SELECT date, network, os, country, campaign_uni, cost, installs, d1_arpu, d3_arpu, d7_arpu,
       d180_arpu, cohort_day_0, cohort_day_3, cohort_day_7, d1_net_revenue, d3_net_revenue,
       d7_net_revenue, """ + _ratio("cost", "cohort_day_0") + """ AS average_cpi,
       """ + _ratio("cost", "installs") + """ AS average_ecpi_check
FROM campaign_agg"""

WEEKLY_VIDEO_REPORT_SQL = CAMPAIGN_REPORT_SQL

# --- what readers saw earlier, and what became of decisions -----------------------

_COHORT_BUCKETS = "WITH " + DECIDED_LATEST_CTE + """
SELECT os, tracker, date, country, max(cohort_size) AS cohort_size,
       CASE WHEN bool_or(bucket = 'Blacklist') THEN 'Blacklist'
            WHEN bool_or(bucket = 'Greylist') THEN 'Greylist' ELSE 'RON' END AS bucket
FROM decided WHERE tracker IS NOT NULL GROUP BY ALL"""

WEEKLY_DECISION_CHANGES_SQL = (
    "WITH earlier AS (" + as_of(_COHORT_BUCKETS, "2018-07-22 00:00") + "),\nlater AS ("
    + as_of(_COHORT_BUCKETS, "2018-07-29 00:00") + """)
SELECT e.os, e.tracker, e.date, e.country, e.bucket AS old_bucket, l.bucket AS new_bucket,
       greatest(e.cohort_size, l.cohort_size) AS cohort_size
FROM earlier e JOIN later l USING (os, tracker, date, country) WHERE e.bucket <> l.bucket"""
)

_FIGURES = "WITH " + CONFORMED_COHORTS_CTE.replace(KEPT_COHORTS_CTE, _KEPT_LATEST_CTE) + """,
mapped AS (
    SELECT *, CASE source WHEN 'Vungle' THEN 'Paid:Video:Vungle' WHEN 'Unity Ads' THEN 'Paid:Video:Unity'
                          WHEN 'AdColony' THEN 'Paid:Video:AdColony'
                          WHEN 'SupersonicAds' THEN 'Paid:Video:Supersonic'
                          WHEN 'AppLovin' THEN 'Paid:Video:AppLovin'
                          WHEN 'TapJoy' THEN 'Paid:Video:TapJoy' END AS network
    FROM latest_spend
)
SELECT date, network, 'installs' AS measure, struct_pack(os, tracker, country, days_after_install)::VARCHAR AS cell,
       CASE WHEN days_after_install = 0 THEN cohort_size ELSE 0 END::DOUBLE AS value
FROM conformed_cohorts
UNION ALL
SELECT date, network, 'd7_net_revenue', struct_pack(os, tracker, country, days_after_install)::VARCHAR,
       CASE WHEN days_after_install <= 7 THEN 0.7e0 * revenue ELSE 0 END
FROM conformed_cohorts
UNION ALL
SELECT date, network, 'cost', struct_pack(source, os, country, campaign)::VARCHAR, coalesce(cost, 0)
FROM mapped WHERE network IS NOT NULL"""

_PUBLISHED_KEYS = as_of("WITH " + LATEST_CTE + """
SELECT DISTINCT date, struct_pack(os, tracker, country := coalesce(country, '0'), days_after_install)::VARCHAR AS cell
FROM latest_cohorts
UNION SELECT DISTINCT date, struct_pack(source, os, country, campaign)::VARCHAR FROM latest_spend""", "2018-07-22 00:00")

REPORT_REVISION_BRIDGE_SQL = (
    "WITH before AS (" + as_of(_FIGURES, "2018-07-22 00:00") + "),\nafterwards AS (" + _FIGURES
    + "),\nknown AS (" + _PUBLISHED_KEYS + """),
parts AS (
    SELECT date, network, measure, value AS published, 0 AS added, 0 AS current FROM before
    UNION ALL
    SELECT a.date, a.network, a.measure, 0, CASE WHEN k.cell IS NULL THEN a.value ELSE 0 END, a.value
    FROM afterwards a LEFT JOIN known k ON a.date = k.date AND a.cell = k.cell
)
SELECT date, network, measure, round(sum(published), 4) AS published, round(sum(added), 4) AS added,
       round(sum(current) - sum(published) - sum(added), 4) + 0 AS restated, round(sum(current), 4) AS current
FROM parts GROUP BY date, network, measure"""
)

INCOMPLETE_COHORTS_SQL = "WITH " + LATEST_CTE + """,
known AS (SELECT * FROM latest_cohorts WHERE country <> 'zz'),
cohorts AS (SELECT os, tracker, date, country, max(days_after_install) AS max_age,
                   list(days_after_install) AS ages,
                   arg_max_null(revenue_total, days_after_install) FILTER (WHERE days_after_install <= 7) AS total,
                   sum(coalesce(revenue, 0)) FILTER (WHERE days_after_install <= 7) AS revenue
            FROM known GROUP BY os, tracker, date, country),
gaps AS (SELECT *, list_filter(range(0, least(max_age, 7) + 1), lambda a: NOT list_contains(ages, a)) AS missing
         FROM cohorts)
SELECT os, tracker, date, country, max_age, len(missing) AS missing_ages, missing[1] AS first_missing_age,
       round(total - revenue, 4) + 0 AS revenue_gap
FROM gaps WHERE len(missing) > 0"""

PUBLISHER_RETURN_SQL = "WITH " + _over_latest(PUBLISHER_REPORT_CTE) + """,
split AS (
    SELECT p.*, p.cost * CASE WHEN c.installs > 0 THEN p.cohort_day_0 / c.installs ELSE 1.0 / c.publishers END AS part
    FROM publisher_report p
    JOIN (SELECT date, network, os, country, campaign_uni, sum(cohort_day_0) AS installs, count(*) AS publishers
          FROM publisher_report GROUP BY ALL) c USING (date, network, os, country, campaign_uni)
),
sums AS (
    SELECT network, os, adgroup, sum(cohort_day_0)::BIGINT AS installs, sum(d7_net_revenue) AS d7_net_revenue,
           sum(part) AS cost, (sum(cohort_day_0) FILTER (WHERE cost IS NOT NULL))::BIGINT AS costed_installs,
           sum(d7_net_revenue) FILTER (WHERE cost IS NOT NULL) AS costed_d7_net_revenue
    FROM split GROUP BY network, os, adgroup
)
SELECT *, """ + _ratio("cost", "costed_installs") + """ AS cpi,
       """ + _ratio("costed_d7_net_revenue", "cost") + """ AS d7_roas
FROM sums"""

_COUNTED_ONCE_CTE = "WITH " + DECIDED_LATEST_CTE + """,
once AS (
    SELECT network, os, country, campaign_uni, any_value(adgroup) AS adgroup, tracker, date, days_after_install,
           max(cohort_size) AS cohort_size, max(revenue) AS revenue, max(revenue_total) AS revenue_total,
           bool_or(bucket = 'Blacklist') AS paused,
           max(CASE WHEN abs(spend_cpi) <> 'inf'::DOUBLE THEN spend_cpi END) AS finite_cpi
    FROM decided WHERE tracker IS NOT NULL AND date IS NOT NULL
    GROUP BY network, os, country, campaign_uni, tracker, date, days_after_install
)"""

INSTALLS_AFTER_PAUSE_SQL = _COUNTED_ONCE_CTE + """,
pauses AS (
    SELECT network, os, country, campaign_uni, adgroup, min(date + days_after_install::INTEGER) AS paused_on
    FROM once WHERE paused GROUP BY ALL
)
SELECT network, os, country, campaign_uni, adgroup, paused_on,
       coalesce(sum(cohort_size) FILTER (WHERE days_after_install = 0 AND date <= paused_on), 0)::BIGINT AS installs_before,
       coalesce(sum(cohort_size) FILTER (WHERE days_after_install = 0 AND date > paused_on), 0)::BIGINT AS installs_after,
       coalesce(0.7e0 * sum(revenue) FILTER (WHERE days_after_install <= 7 AND date > paused_on), 0) AS d7_net_revenue_after,
       max(date) FILTER (WHERE days_after_install = 0 AND cohort_size > 0) AS last_install_date
FROM once JOIN pauses USING (network, os, country, campaign_uni, adgroup)
GROUP BY ALL"""
