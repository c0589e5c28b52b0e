-- Each request once, with a number shared by the requests that ask for the same types.
SELECT *, dense_rank() OVER (
           ORDER BY arg_phrase, arg_cat1, arg_cat2, return_phrase, ret_cat1, ret_cat2) AS search_id
FROM (SELECT DISTINCT * FROM search_requests)
