-- uses: new_user_performance
SELECT * FROM new_user_performance
