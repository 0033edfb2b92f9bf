-- needs: top100
SELECT visitorid, rank, itemid, als_score FROM top100
