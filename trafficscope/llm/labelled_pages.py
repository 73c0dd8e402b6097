"""Small web pages with their main text marked, from which the page model learns.

The pages are made up for training.  ``~`` before a tag's name marks a block
whose own text belongs to the article; every other block is page furniture.
"""

PAGES = [
    """<html><head><title>Rain</title></head><body><nav class="menu"><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>
    <div class="ad">Buy new boots now at half price.</div><~article><~h1>Rain is due in the north</h1><~p>The rain that fell last night will last until the end of the week, the weather office said.</p><~p>Roads near the river may close.</p></article>
    <footer>&copy; 2020 The Daily Post. All rights reserved.</footer></body></html>""",
    """<html><body><header><h1><a href="/">Garden Letters</a></h1><p>Notes from a small garden</p></header><div id="sidebar"><h3>Archive</h3><ul><li><a href="/1">May</a></li><li><a href="/2">June</a></li></ul></div>
    <~div class="post"><~h2>How to prune roses</h2><~p>Cut the old wood first, just above a bud that looks outward.</p><~ul><~li>Use clean, sharp shears.</li><~li>Burn what you cut off.</li></ul><~p>Then feed the plant.</p></div>
    <div class="comments"><h3>2 comments</h3><div class="comment"><p>Thank you, this helped me a lot with my old roses.</p></div><div class="comment"><p>When should I do this in a cold climate?</p></div><form><label>Your name</label><button>Send</button></form></div></body></html>""",
    """<html><body><div class="cookie-notice"><p>We use cookies to improve this site.</p><button>Accept</button></div><div class="nav"><a href="/a">Sport</a> <a href="/b">Money</a></div>
    <~main><~h1>Team wins the cup</h1><~p>It was the third win in a row for the side, which had begun the year at the foot of the table.</p><~blockquote>We never gave up, the captain said.</blockquote><aside><h4>Read also</h4><p><a href="/c">Five matches to remember</a></p></aside><~p>The next game is in May.</p></main>
    <div id="footer"><p>Contact us | Terms | Privacy</p></div></body></html>""",
    """<html><body><div id="page"><div id="top"><a href="/">Start</a></div><~div id="content"><~h1>Boiling an egg</h1><~p>Put the egg into boiling water.</p><~ol><~li>Wait for six minutes.</li><~li>Cool it under the tap.</li></ol><~table><~tr><~td>Soft</td><~td>5 minutes</td></tr><~tr><~td>Hard</td><~td>10 minutes</td></tr></table></div>
    <div class="related"><h3>More recipes</h3><ul><li><a href="/s">Soup</a></li><li><a href="/b">Bread</a></li></ul></div><div class="share"><a href="/t">Share</a></div></div></body></html>""",
    """<html><body><nav><ul><li><a href="/x">thing</a></li><li><a href="/y">other</a></li><li><a href="/z">more</a></li></ul></nav><div class="banner">Sale ends today. Do not miss it.</div>
    <~article><~h1>Short note</h1><~p>Done.</p><~p>Yes.</p><~p>A longer paragraph follows here, with several words, to fill the page and to end it.</p></article><footer>&copy; example.com &middot; A line of text that looks like a sentence.</footer></body></html>""",
    """<html><body><header><nav><a href="/">Home</a><a href="/w">World</a></nav></header><~section class="story-body"><~h1>Bridge opens after two years</h1><~p>The bridge over the bay opened on Monday, two years late.</p><div class="advert"><p>Fly away this summer from 99.</p></div><~p>Some 30,000 cars are expected to cross it each day.</p><~h2>Costs</h2><~p>The costs doubled.</p><div class="newsletter"><p>Subscribe to our letter for more stories like this.</p><form><p>Your address</p></form></div></section>
    <section class="comments"><h2>Comments</h2><article class="comment"><p>I drove over it this morning and the view is very fine indeed.</p></article></section><footer><p>About us</p></footer></body></html>""",
    """<html><body><div class="wrapper"><aside class="widget"><p>Popular this week</p><ul><li><a href="/p">A story</a></li></ul></aside><~div class="entry-content"><~p>My first week in the new town went by quickly, and I have not yet seen the sea.</p><~p>Tomorrow I will.</p><~pre>ferry 10:30</pre></div><div class="notice"><p>This site is closed for repairs on Sunday night.</p></div></div></body></html>""",
    """<html><body><nav><ul><li><a href="/q">Quick</a></li><li><a href="/v">very</a></li></ul></nav><div class="ad">A short sentence is here.</div><~article><~h1>Tide tables</h1></article><footer>&copy; tides.example.org &middot; Set by hand.</footer></body></html>""",
    """<html><body><~h1>A page without any frame</h1><~p>It has plain paragraphs only, as old pages often do.</p><~p>That is all.</p></body></html>""",
    """<html><body><~div>A bare block of text that fills the page with a few plain sentences. Nothing else is here.</div></body></html>""",
    """<~body>Text without any markup at all, as a plain file would have it.</body>""",
    """<html><body><div class="navbar"><a href="/">Index</a> <a href="/2">Next</a></div><~h1>Notes on knots</h1><~p>A reef knot joins two ropes of the same width.</p><~p>A bowline makes a loop that holds.</p><~h2>Practice</h2><~p>Tie each one ten times.</p><div class="footer">Last changed in March</div></body></html>""",
    """<html><body><~p>The lamp was lit again in spring.</p><~p>Ships had missed it, and so had the village on the hill.</p><~ul><~li>First lit in 1880</li><~li>Dark since 1991</li></ul><div id="sidebar">Opening hours</div></body></html>""",
    """<html><body><nav><a href="/">Home</a></nav><~article class="post"><~h1>A walk along the canal</h1><~p>The path is flat and dry, and it takes two hours.</p><~p>Bring bread for the ducks.</p>
    <div class="comments"><h3>3 comments</h3><div class="comment"><p>We walked it last week with the children and enjoyed every bit of it.</p></div><div class="comment"><p>Is the bridge open again?</p></div><p>Be kind to each other.</p></div></article><footer>Imprint</footer></body></html>""",
    """<html><body><header><p>The Baker</p></header><~main><~article><~h2>Rye bread in a day</h2><~p>Mix the flour with warm water in the morning.</p><~ul><~li>500 g of rye flour</li><~li>A spoon of salt</li></ul><~p>Bake it in the evening.</p>
    <section id="comments" class="comments-area"><h2>What readers say</h2><ol class="comment-list"><li class="comment"><article><p>Mine came out a little flat, but the taste was very good.</p></article><ul class="replies"><li><p>Let it rest for longer.</p></li></ul></li></ol></section></article></main></body></html>""",
    """<html><body><~article><~h1>Old maps of the coast</h1><~p>The library shows forty maps until June.</p><div class="discussion"><div><p>The one of the harbour is wonderful, I could have looked at it for hours.</p></div></div><~p>Entry is free.</p></article></body></html>""",
]
