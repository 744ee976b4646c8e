-- Sites and capacity by region and type, with shares.
SELECT region, site_type, count(*)::BIGINT AS sites, round(count(*) * 100.0 / sum(count(*)) OVER (), 2)::DOUBLE AS share_pct,
       sum(capacity_mw) AS capacity_mw, count_if(flexible)::BIGINT AS flexible_sites,
       round(count_if(flexible) * 100.0 / count(*), 2)::DOUBLE AS flexible_pct
FROM sites GROUP BY region, site_type
