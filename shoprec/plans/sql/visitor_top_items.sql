-- needs: interactions
SELECT visitorid, CAST(rank AS INTEGER) AS rank, itemid, interaction_value FROM (
  SELECT visitorid, itemid, round(interaction_value, 6) AS interaction_value,
         row_number() OVER (PARTITION BY visitorid ORDER BY round(interaction_value, 6) DESC, itemid ASC) AS rank
  FROM interactions
) WHERE rank <= 5
