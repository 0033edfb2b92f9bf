-- needs: interactions
SELECT visitorid, itemid, interaction_value, last_timestamp FROM interactions
