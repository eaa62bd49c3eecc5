SELECT * FROM ERR ORDER BY wape DESC NULLS LAST, equipment_category
