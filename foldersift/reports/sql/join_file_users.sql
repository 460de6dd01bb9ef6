SELECT id, name, user_email, viewed_by_me, viewed_by_me_time
FROM stored_files JOIN stored_user_files USING (id)
