-- needs: latest_props
SELECT itemid, property, value, updated_at FROM latest_props
