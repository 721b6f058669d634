SELECT * FROM (VALUES
    ('/home', 'Home'),
    ('/lander-1', 'Lander 1'),
    ('/lander-2', 'Lander 2'),
    ('/lander-3', 'Lander 3'),
    ('/lander-4', 'Lander 4'),
    ('/lander-5', 'Lander 5')) AS t(pageview_url, entry_label)
