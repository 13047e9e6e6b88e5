SELECT * FROM deal_comments
