"""Hand-written stored pages for extraction tests.

All pages, names and links here are made up for the tests; several are
deliberately malformed (unclosed tags, entities, markup inside scripts).
"""

import datetime as dt

T0 = dt.datetime(2017, 9, 1, 12, 0, 0)
T1 = dt.datetime(2017, 9, 2, 12, 0, 0)

CONFERENCE_2016 = """<html><head><script>var nav='<a>1999</a>';</script></head><body>
<div id="seasons">
<a>2015</a>
&nbsp;
<a> 2016 </a>
<a>n/a</a>
</div>
<div id="conferences">
<h2>Conferences</h2>
<a>North</a>
<a>South &amp; East</a>
</div><br></body></html>"""

TEAM_INDEX_2016 = """<html><body>
<div class="conference"><h1>North</h1><a href="/2016/team/1/index.html">Alder A&amp;M</a>
<a href="/2016/team/2/index.html"> Birch </a></div>
<div class="conference"><h1>South</h1><a href="/2016/team/3/index.html">Cedar</a><p>Updated<br></div>
</body></html>"""

TEAM_1 = """<div class="team-record"><table><tr><td>All games</td><td>9-4</td></tr>
<tr><td>Conference</td><td>5-3</td></tr></table></div>"""
TEAM_2 = """<div class="team-record"><table><tr><td>All games</td><td>-</td></tr></table></div>"""
TEAM_3 = """<div class="team-record"><table><tr><td>All games</td><td>10-2</td></tr></table></div>"""

ROSTER_1 = """<html><body><script>document.write('<a href="/x">fake</a>')</script>
<div class="team-roster"><table>
<tr><th>No</th><th>Name</th><th>Pos</th><th>Yr</th><th>Ht</th><th>Wt</th><th>Town</th><th>School</th></tr>
<tr><td>7</td><td><a href="/2016/player/1/11/index.html">Vale, Sam</a></td><td>QB</td><td>JR</td>
    <td>6-2</td><td>210</td><td>Maple Ridge, OH</td><td>Ridge HS</td></tr>
<tr><td>-</td><td>Oakes,&nbsp;Lee</td><td>RB</td><td>FR</td><td></td><td>-</td><td>Cedarville, TX</td><td>Cedar HS</td></tr>
<tr><td>12</td><td><a href="http://other.example/p/9">Vale, Sam</a></td><td>WR</td><td>SO</td><td>5-11
<tr><td>+3</td><td><a href="/2016/player/1/13/index.html">Jos&eacute;, Ana</a></td><td>K</td></tr>
</table></div></body></html>"""

PLAYER_11 = """<html><body><h1>Vale, Sam</h1>
<table><caption>Passing</caption><tr><th>G</th><th>Att</th><th>Yards/Att</th><th>Int.</th></tr>
<tr><td>12</td><td>300</td><td>7.5</td><td>-</td><td>99</td></tr></table>
<table><caption> </caption><tr><th>G</th></tr><tr><td>1</td></tr></table>
<table class="gamelog"><tr><th>Date</th></tr><tr><td>2016-09-01</td></tr></table>
<table><caption>Rushing</caption><tr><th>G</th><th>Yards</th><th>TD</th></tr>
<tr><th>Totals</th></tr><tr><td>11</td><td>1,234</td></tr></table>
</body></html>"""

IMAGES_A = '<div id="res"><img src="a.jpg"><img src="b.jpg"><img src="c.jpg"><img src="d.jpg"><img src="e.jpg"></div>'
IMAGES_B = '<div id="res"><img src="only.jpg"><img alt="no source"></div>'
IMAGES_C = '<div id="res"><img src="x.jpg"><img src="y.jpg"></div>'

PAGES = [
    (1, "/2016/conference/index.html", T0, 200, CONFERENCE_2016),
    (2, "/2016/team/index-1.html", T0, 200, TEAM_INDEX_2016),
    (3, "/2016/team/1/index.html", T0, 200, TEAM_1),
    (4, "/2016/team/2/index.html", T0, 200, TEAM_2),
    # The current copy of team 3 is a newer 404, so its record is unknown.
    (5, "/2016/team/3/index.html", T0, 200, TEAM_3),
    (6, "/2016/team/3/index.html", T1, 404, None),
    (7, "/2016/team/1/roster.html", T1, 200, ROSTER_1),
    # An older copy of the roster page fetched again later: never current.
    (8, "/2016/team/1/roster.html", T0, 200, "<div class='team-roster'><table><tr><td>old</td></tr></table></div>"),
    (9, "/2016/player/1/11/index.html", T0, 200, PLAYER_11),
    (10, "/2016/player/1/13/index.html", T0, 200, ""),
    (11, "/images/search?q=a", T0, 200, IMAGES_A),
    (12, "/images/search?q=b", T0, 200, IMAGES_B),
    (13, "/images/search?q=c", T0, 500, IMAGES_C),
    (14, "/2016/player/1/12/index.html", T0, 404, None),
]

SCHEMA = "page_id long, url string, fetched_at timestamp_ntz, http_status int, html string"
