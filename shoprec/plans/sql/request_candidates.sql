-- needs: req_cands
SELECT request_id, itemid, als_rank, als_score FROM req_cands
