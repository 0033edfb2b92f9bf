-- needs: top100, als_q
SELECT visitorid, itemid, als_score AS score, als_score - q AS confidence_lower, als_score + q AS confidence_upper FROM top100, als_q
