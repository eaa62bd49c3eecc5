SELECT equipment_category, count_if(risk_status = 'OK')::BIGINT AS ok,
       count_if(risk_status = 'Reorder Now')::BIGINT AS reorder_now, count_if(risk_status = 'Critical')::BIGINT AS critical
FROM REC WHERE risk_status IS NOT NULL AND equipment_category IS NOT NULL GROUP BY ALL
ORDER BY ok + reorder_now + critical, equipment_category
