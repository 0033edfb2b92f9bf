-- needs: events_clean
SELECT event_ts, visitorid, itemid, event, event_type, transactionid FROM events_clean
