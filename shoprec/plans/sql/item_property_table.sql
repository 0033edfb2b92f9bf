-- needs: item_props
SELECT itemid, available, brand, categoryid, color, description, price, title FROM item_props
