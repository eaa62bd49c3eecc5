SELECT
    (SELECT count(*) FROM (SELECT DISTINCT sku_id, location_id FROM stock_snapshot
                           EXCEPT SELECT DISTINCT sku_id, location_id FROM demand_weekly))::BIGINT AS snapshot_only_pairs,
    (SELECT count(*) FROM (SELECT DISTINCT sku_id, location_id FROM demand_weekly
                           EXCEPT SELECT DISTINCT sku_id, location_id FROM stock_snapshot))::BIGINT AS demand_only_pairs
