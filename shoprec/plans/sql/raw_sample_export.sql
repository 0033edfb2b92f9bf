SELECT "timestamp", visitorid, event, itemid, transactionid FROM shop_events
ORDER BY "timestamp", visitorid, itemid NULLS FIRST, event, transactionid NULLS FIRST LIMIT 1000
