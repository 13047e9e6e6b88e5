-- uses: new_deal_comments
SELECT * FROM new_deal_comments
